-- Requests with a row in a failed batch, before and after its withdrawal. Both states by the same rule: newest row, newest known dates.
WITH failed AS (SELECT batch_id FROM batch_control WHERE upper(trim(batch_status)) = 'FAILED'),
kept AS (SELECT *, true AS stays FROM exam_request_extracts WHERE batch_id NOT IN (FROM failed)),
both_states AS (SELECT *, false AS stays FROM exam_request_extracts UNION ALL FROM kept),
states AS (
    SELECT stays, exam_request_id,
           nullif(upper(trim(arg_max(coalesce(request_status, ''), (extraction_timestamp, source_system = 'OMS', source_record_id)))), '') AS request_status,
           arg_max(request_received_date, (extraction_timestamp, source_system = 'OMS', source_record_id)) AS request_received_date,
           arg_max(assignment_date, (extraction_timestamp, source_system = 'OMS', source_record_id)) AS assignment_date,
           arg_max(appointment_scheduled_date, (extraction_timestamp, source_system = 'OMS', source_record_id)) AS appointment_scheduled_date,
           arg_max(exam_completed_date, (extraction_timestamp, source_system = 'OMS', source_record_id)) AS exam_completed_date,
           arg_max(request_closed_date, (extraction_timestamp, source_system = 'OMS', source_record_id)) AS request_closed_date
    FROM both_states GROUP BY ALL
)
SELECT b.exam_request_id,
       CASE WHEN a.exam_request_id IS NULL THEN 'REMOVED'
            WHEN (a.request_status, a.request_received_date, a.assignment_date, a.appointment_scheduled_date, a.exam_completed_date, a.request_closed_date)
                 IS NOT DISTINCT FROM
                 (b.request_status, b.request_received_date, b.assignment_date, b.appointment_scheduled_date, b.exam_completed_date, b.request_closed_date)
            THEN 'UNCHANGED' ELSE 'CHANGED' END AS change,
       b.request_status AS previous_status, a.request_status, a.request_received_date, a.assignment_date, a.appointment_scheduled_date,
       a.exam_completed_date, a.request_closed_date
FROM (FROM states WHERE NOT stays) b LEFT JOIN (FROM states WHERE stays) a USING (exam_request_id)
WHERE b.exam_request_id IN (SELECT exam_request_id FROM exam_request_extracts WHERE batch_id IN (FROM failed))
