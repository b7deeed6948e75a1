-- Count, share, mean and median hours of requests by primary stage and bottleneck type.
WITH {request_state}
SELECT primary_stage, bottleneck_type, count(*) AS requests,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS share_pct,
       avg(primary_hours) AS mean_hours, median(primary_hours) AS median_hours
FROM stage_primary GROUP BY primary_stage, bottleneck_type
