-- Distribution of hours per processing stage.
WITH {request_state},
long AS (
    SELECT 'VALIDATION' AS stage, validation_hours AS hours, 48 AS t FROM stage_primary
    UNION ALL SELECT 'QUEUE_WAIT', queue_wait_hours, 72 FROM stage_primary
    UNION ALL SELECT 'SCHEDULING', scheduling_hours, 48 FROM stage_primary
    UNION ALL SELECT 'APPOINTMENT_WAIT', appointment_wait_hours, 168 FROM stage_primary
    UNION ALL SELECT 'QA_REVIEW', qa_review_hours, 72 FROM stage_primary
)
SELECT stage, count(*) AS measured, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.75) AS p75_hours, quantile_cont(hours, 0.9) AS p90_hours,
       avg(CASE WHEN hours > t THEN 1.0 ELSE 0.0 END) * 100 AS flagged_pct
FROM long WHERE hours IS NOT NULL GROUP BY stage
