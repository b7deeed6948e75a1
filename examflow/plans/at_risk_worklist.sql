-- Open requests that breached or have at most five days left on their SLA.
WITH {request_state},
open_req AS (
    SELECT exam_request_id, facility_code, request_priority,
           CAST(sla_days_allowed - date_diff('day', request_received_date, DATE '{as_of}') AS INTEGER) AS days_left
    FROM req_sla
    WHERE request_closed_date IS NULL AND sla_days_allowed IS NOT NULL
      AND NOT coalesce(request_status IN ('CLOSED', 'CANCELLED', 'EXAM_COMPLETED'), false)
)
SELECT exam_request_id, facility_code, request_priority, days_left,
       CASE WHEN days_left < 0 THEN 'BREACHED' WHEN days_left <= 1 THEN 'DUE_1' WHEN days_left <= 3 THEN 'DUE_3' ELSE 'DUE_5' END AS risk
FROM open_req WHERE days_left <= 5
ORDER BY days_left, exam_request_id LIMIT 500
