-- QA events of every evaluation in order.
WITH events AS (SELECT DISTINCT ON (qa_event_id) * FROM qa_event_extracts ORDER BY qa_event_id, extraction_timestamp DESC, source_record_id DESC),
delivered AS (SELECT evaluation_id, bool_or(report_delivered_to_va_date IS NOT NULL) AS is_delivered FROM evaluation_extracts GROUP BY 1)
SELECT qa_event_id, evaluation_id, row_number() OVER w AS event_sequence, event_type, qa_cycle_number, review_outcome, event_timestamp,
       lag(event_timestamp) OVER w AS previous_event_timestamp, lead(event_timestamp) OVER w AS next_event_timestamp,
       date_diff('day', first_value(event_timestamp) OVER w, event_timestamp) AS days_in_qa, is_delivered
FROM events LEFT JOIN delivered USING (evaluation_id)
WINDOW w AS (PARTITION BY evaluation_id ORDER BY event_timestamp, qa_event_id)
