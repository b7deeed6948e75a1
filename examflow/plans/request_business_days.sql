-- Business days from receipt to closure of each closed request: days between, less 2 per
-- Sunday-started week boundary crossed, less 1 for a Sunday start and 1 for a Saturday end.
WITH {request_state}
SELECT exam_request_id,
       CAST(date_diff('day', request_received_date, request_closed_date)
            - 2 * (date_diff('day', request_received_date - CAST(dayofweek(request_received_date) AS INTEGER),
                             request_closed_date - CAST(dayofweek(request_closed_date) AS INTEGER)) // 7)
            - CASE WHEN dayofweek(request_received_date) = 0 THEN 1 ELSE 0 END
            - CASE WHEN dayofweek(request_closed_date) = 6 THEN 1 ELSE 0 END AS INTEGER) AS business_days
FROM req_sla
WHERE request_closed_date IS NOT NULL
