-- Stuck open requests with the reason and its measure.
WITH {request_state}, {staged_evaluation_rows},
live AS (FROM req_agg WHERE request_closed_date IS NULL AND coalesce(upper(trim(request_status)), '') NOT IN ('CLOSED', 'CANCELLED')),
eligibility AS (
    SELECT DISTINCT ON (exam_request_id) exam_request_id, eligibility_status FROM exam_request_extracts
    ORDER BY exam_request_id, extraction_timestamp DESC, (source_system = 'OMS') DESC, source_record_id
),
reviews AS (
    SELECT evaluation_id, count(DISTINCT qa_event_id) FILTER (upper(trim(review_outcome)) = 'DEFICIENCY_FOUND') AS failed,
           count(*) FILTER (upper(trim(review_outcome)) = 'APPROVED') AS approved
    FROM qa_event_extracts GROUP BY 1
)
SELECT exam_request_id, 'INCOMPLETE_REQUEST' AS exception_type, date_diff('day', request_received_date, DATE '{as_of}') AS measure
FROM live JOIN eligibility USING (exam_request_id)
WHERE eligibility_confirmed_date IS NULL AND upper(trim(eligibility_status)) = 'PENDING' AND date_diff('day', request_received_date, DATE '{as_of}') > 14
UNION ALL
SELECT exam_request_id, 'ASSIGNMENT_REJECTED', count(DISTINCT trim(evaluator_npi)) AS n
FROM assignment_events WHERE upper(trim(event_type)) = 'REJECTED' AND exam_request_id IN (SELECT exam_request_id FROM live)
GROUP BY 1 HAVING n >= 3
UNION ALL
SELECT exam_request_id, 'REPORT_REJECTED', max(failed)
FROM staged_evaluation JOIN reviews USING (evaluation_id)
WHERE failed >= 2 AND approved = 0 AND exam_request_id IN (SELECT exam_request_id FROM live) GROUP BY 1
