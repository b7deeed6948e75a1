-- Assignment attempts, rejections, reassignments, response time and workload per request.
SELECT exam_request_id,
       count(*) FILTER (WHERE event_type IN ('ASSIGNED', 'REASSIGNED')) AS attempts,
       count(*) FILTER (WHERE event_type = 'REJECTED') AS rejections,
       count(*) FILTER (WHERE event_type = 'REASSIGNED') AS reassignments,
       avg(CAST(time_to_response_hours AS DOUBLE)) AS mean_response_hours,
       max(examiner_current_workload) AS peak_workload,
       coalesce(max(examiner_current_workload) > 20, false) AS overloaded,
       first(evaluator_npi ORDER BY event_timestamp DESC, assignment_event_id DESC) FILTER (WHERE event_type = 'ACCEPTED') AS final_evaluator_npi
FROM assignment_events GROUP BY exam_request_id
