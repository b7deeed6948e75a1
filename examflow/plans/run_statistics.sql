-- Daily run counts, success rate, mean duration and last success per job.
SELECT pipeline_name, CAST(execution_start_time AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE execution_status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE execution_status = 'SUCCESS') * 1.0 / count(*) AS success_rate,
       avg(CAST(duration_minutes AS DOUBLE)) AS mean_minutes,
       max(execution_start_time) FILTER (WHERE execution_status = 'SUCCESS') AS last_success
FROM run_history GROUP BY pipeline_name, CAST(execution_start_time AS DATE)
