-- The ten most frequent deficiency category and severity pairs.
WITH ev AS (
    SELECT DISTINCT ON (qa_event_id) *
    FROM qa_event_extracts ORDER BY qa_event_id, extraction_timestamp DESC, source_record_id DESC
), d AS (
    SELECT deficiency_category, deficiency_severity, count(*) AS occurrences, count(DISTINCT evaluation_id) AS evaluations
    FROM ev WHERE review_outcome = 'DEFICIENCY_FOUND' AND deficiency_category IS NOT NULL
    GROUP BY deficiency_category, deficiency_severity
)
SELECT *, occurrences * 100.0 / sum(occurrences) OVER () AS share_pct FROM d
ORDER BY occurrences DESC, deficiency_category, deficiency_severity NULLS FIRST LIMIT 10
