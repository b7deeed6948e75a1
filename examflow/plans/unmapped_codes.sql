-- Distinct source codes in the extracts without an active mapping, with occurrences.
WITH codes AS (
    SELECT source_system, 'SPECIALTY' AS category, specialty AS source_code FROM evaluator_extracts
    UNION ALL SELECT source_system, 'SPECIALTY', required_specialty FROM exam_request_extracts
    UNION ALL SELECT source_system, 'REQUEST_TYPE', request_type FROM exam_request_extracts
    UNION ALL SELECT source_system, 'APPOINTMENT_STATUS', appointment_status FROM appointment_extracts
)
SELECT c.source_system, c.category, c.source_code, count(*) AS rows
FROM codes c
WHERE c.source_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM code_mappings m WHERE m.active_flag AND m.source_system = c.source_system
      AND m.category = c.category AND m.source_code = c.source_code)
GROUP BY c.source_system, c.category, c.source_code
