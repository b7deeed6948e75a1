-- Groups of requests for the same examination, by comparing every pair of a veteran's requests.
WITH RECURSIVE {request_state},
asked AS (
    SELECT exam_request_id AS id, request_received_date AS received, coalesce(request_closed_date, DATE '9999-12-31') AS closed,
           (SELECT replace(replace(veteran_ssn, '-', ''), ' ', '') FROM exam_request_extracts e WHERE e.exam_request_id = s.exam_request_id
                AND trim(veteran_ssn) <> '' ORDER BY extraction_timestamp DESC, (source_system = 'OMS') DESC, source_record_id LIMIT 1) AS ssn,
           (SELECT list_distinct(list_filter(list_transform(string_split(requested_conditions, ','), lambda c: upper(trim(c))), lambda c: c <> ''))
            FROM exam_request_extracts e WHERE e.exam_request_id = s.exam_request_id AND trim(requested_conditions) <> ''
            ORDER BY extraction_timestamp DESC, (source_system = 'OMS') DESC, source_record_id LIMIT 1) AS conditions
    FROM req_agg s WHERE coalesce(upper(trim(request_status)), '') <> 'CANCELLED'
),
pairs AS (
    SELECT a.id AS a, b.id AS b FROM asked a JOIN asked b ON a.ssn = b.ssn AND a.ssn <> '' AND a.id <> b.id
        AND a.received <= b.closed AND b.received <= a.closed AND list_has_any(a.conditions, b.conditions)
),
reached AS (SELECT a AS id, a AS other FROM pairs UNION SELECT r.id, p.b FROM reached r JOIN pairs p ON p.a = r.other),
members AS (SELECT r.id, o.id AS other, o.received, o.conditions FROM reached r JOIN asked o ON o.id = r.other)
SELECT id AS exam_request_id, arg_min(other, (received, other)) AS kept_request_id, arg_min(other, (received, other)) = id AS is_kept,
       count(*) AS group_size, list_aggregate(list_sort(list_distinct(flatten(list(conditions)))), 'string_agg', ', ') AS all_conditions
FROM members GROUP BY id
