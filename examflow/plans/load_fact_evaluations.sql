-- Evaluation facts as first loaded: newest row per pair within a batch, first batch wins.
WITH b AS (
    SELECT *, strptime(regexp_extract(batch_id, '(\d{8})$', 1), '%Y%m%d') AS bdate,
           max(extraction_timestamp) OVER (PARTITION BY batch_id) AS bts
    FROM evaluation_extracts
), per_batch AS (
    SELECT DISTINCT ON (evaluation_id, medical_condition_code, batch_id) *
    FROM b ORDER BY evaluation_id, medical_condition_code, batch_id, extraction_timestamp DESC,
             (source_system = 'OMS') DESC, source_record_id DESC
)
SELECT DISTINCT ON (evaluation_id, medical_condition_code)
       evaluation_id, medical_condition_code, batch_id AS first_batch_id, exam_request_id, evaluation_date,
       evaluation_cost_amount, report_delivered_to_va_date, qa_outcome
FROM per_batch ORDER BY evaluation_id, medical_condition_code, bdate, bts, batch_id
