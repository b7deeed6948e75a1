-- Share of rows with every critical column filled per extract table, graded.
WITH c AS (
    SELECT 'veteran_extracts' AS table_name, count(*) AS rows,
           count(*) FILTER (WHERE NULLIF(trim(veteran_ssn), '') IS NOT NULL AND NULLIF(trim(first_name), '') IS NOT NULL
                            AND NULLIF(trim(last_name), '') IS NOT NULL AND date_of_birth IS NOT NULL) AS complete_rows
    FROM veteran_extracts
    UNION ALL
    SELECT 'exam_request_extracts', count(*),
           count(*) FILTER (WHERE NULLIF(trim(exam_request_id), '') IS NOT NULL AND NULLIF(trim(veteran_ssn), '') IS NOT NULL
                            AND request_received_date IS NOT NULL AND sla_days_allowed IS NOT NULL)
    FROM exam_request_extracts
    UNION ALL
    SELECT 'evaluation_extracts', count(*),
           count(*) FILTER (WHERE NULLIF(trim(evaluation_id), '') IS NOT NULL AND NULLIF(trim(evaluator_npi), '') IS NOT NULL
                            AND evaluation_date IS NOT NULL AND report_completeness_score IS NOT NULL)
    FROM evaluation_extracts
)
SELECT table_name, rows, complete_rows, coalesce(complete_rows * 100.0 / NULLIF(rows, 0), 0.0) AS complete_pct,
       CASE WHEN coalesce(complete_rows * 100.0 / NULLIF(rows, 0), 0.0) >= 95 THEN 'PASS'
            WHEN coalesce(complete_rows * 100.0 / NULLIF(rows, 0), 0.0) >= 90 THEN 'WARN' ELSE 'FAIL' END AS status
FROM c
