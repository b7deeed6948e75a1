-- Hours since the last extract of each source table, graded.
WITH t AS (
    SELECT 'veteran_extracts' AS table_name, source_system, max(extraction_timestamp) AS last_extract FROM veteran_extracts GROUP BY 2
    UNION ALL SELECT 'evaluator_extracts', source_system, max(extraction_timestamp) FROM evaluator_extracts GROUP BY 2
    UNION ALL SELECT 'facility_extracts', source_system, max(extraction_timestamp) FROM facility_extracts GROUP BY 2
    UNION ALL SELECT 'exam_request_extracts', source_system, max(extraction_timestamp) FROM exam_request_extracts GROUP BY 2
    UNION ALL SELECT 'appointment_extracts', source_system, max(extraction_timestamp) FROM appointment_extracts GROUP BY 2
    UNION ALL SELECT 'evaluation_extracts', source_system, max(extraction_timestamp) FROM evaluation_extracts GROUP BY 2
    UNION ALL SELECT 'qa_event_extracts', source_system, max(extraction_timestamp) FROM qa_event_extracts GROUP BY 2
    UNION ALL SELECT 'claim_extracts', source_system, max(extraction_timestamp) FROM claim_extracts GROUP BY 2
), h AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMP '{as_of} 00:00:00') - epoch_us(last_extract)) / 3.6e9) AS BIGINT) AS hours_since FROM t
)
SELECT table_name, source_system, last_extract, hours_since,
       CASE WHEN hours_since <= 24 THEN 'FRESH' WHEN hours_since <= 48 THEN 'ACCEPTABLE' WHEN hours_since <= 168 THEN 'STALE'
            ELSE 'CRITICAL' END AS status
FROM h
