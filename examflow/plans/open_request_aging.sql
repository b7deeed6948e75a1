-- Open requests by status with count and mean and maximum age.
WITH {request_state}
SELECT request_status, count(*) AS requests,
       avg(date_diff('day', request_received_date, DATE '{as_of}')) AS mean_age_days,
       CAST(max(date_diff('day', request_received_date, DATE '{as_of}')) AS INTEGER) AS max_age_days
FROM req_sla
WHERE request_closed_date IS NULL AND NOT coalesce(request_status = 'CANCELLED', false)
GROUP BY request_status
