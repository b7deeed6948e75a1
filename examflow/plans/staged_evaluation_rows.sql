-- Newest row of every evaluation and condition, as a CTE.
staged_evaluation AS (
    SELECT DISTINCT ON (evaluation_id, medical_condition_code) * FROM evaluation_extracts
    ORDER BY evaluation_id, medical_condition_code, extraction_timestamp DESC, (source_system = 'OMS') DESC, source_record_id DESC
)
