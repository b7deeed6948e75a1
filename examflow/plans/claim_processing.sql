-- Claims per current status (each claim's newest row): count, mean days pending up to the
-- notification date or the reference date, and the grant rate over decided claims.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_number
                                     ORDER BY extraction_timestamp DESC, source_record_id DESC) AS rn
        FROM claim_extracts)
    WHERE rn = 1
)
SELECT upper(NULLIF(trim(claim_status), '')) AS claim_status,
       count(*) AS claims,
       avg(date_diff('day', claim_received_date, coalesce(notification_date, DATE '{as_of}')))::DOUBLE AS mean_days_pending,
       count(*) FILTER (WHERE upper(NULLIF(trim(claim_decision), '')) = 'GRANTED')::DOUBLE
           / NULLIF(count(*) FILTER (WHERE upper(NULLIF(trim(claim_decision), '')) IN ('GRANTED', 'DENIED')), 0) AS grant_rate
FROM latest
GROUP BY 1
