-- QA cycles, deficiencies, clarifications, first pass, quality and hours to approval per evaluation.
WITH ev AS (
    SELECT DISTINCT ON (qa_event_id) *
    FROM qa_event_extracts ORDER BY qa_event_id, extraction_timestamp DESC, source_record_id DESC
)
SELECT evaluation_id,
       max(qa_cycle_number) AS cycles,
       count(*) FILTER (WHERE event_type = 'REVIEW_COMPLETED' AND review_outcome = 'DEFICIENCY_FOUND') AS deficiencies,
       count(*) FILTER (WHERE event_type = 'REVIEW_COMPLETED' AND review_outcome = 'CLARIFICATION_REQUESTED') AS clarifications,
       coalesce(bool_or(event_type = 'REVIEW_COMPLETED' AND review_outcome = 'APPROVED' AND qa_cycle_number = 1), false) AS first_pass,
       avg(overall_quality_score) FILTER (WHERE event_type = 'REVIEW_COMPLETED') AS mean_quality_score,
       (epoch_us(max(event_timestamp) FILTER (WHERE event_type = 'REVIEW_COMPLETED' AND review_outcome = 'APPROVED'))
        - epoch_us(min(event_timestamp) FILTER (WHERE event_type = 'SUBMITTED'))) / 3.6e9 AS hours_to_approval
FROM ev GROUP BY evaluation_id
