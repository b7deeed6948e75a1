-- Examiners ranked by overload rate among those with five or more assignments.
WITH per AS (
    SELECT evaluator_npi,
           count(*) FILTER (WHERE event_type IN ('ASSIGNED', 'REASSIGNED')) AS assignments,
           count(*) FILTER (WHERE event_type IN ('ASSIGNED', 'REASSIGNED') AND examiner_current_workload > 20) AS over_n,
           count(*) FILTER (WHERE event_type = 'REJECTED') AS rejections,
           avg(CAST(time_to_response_hours AS DOUBLE)) FILTER (WHERE examiner_current_workload > 20 AND time_to_response_hours IS NOT NULL) AS mean_response_hours_overloaded
    FROM assignment_events GROUP BY evaluator_npi
)
SELECT evaluator_npi, assignments, over_n * 1.0 / assignments AS overload_rate, rejections, mean_response_hours_overloaded
FROM per WHERE assignments >= 5
ORDER BY overload_rate DESC, assignments DESC, evaluator_npi LIMIT 100
