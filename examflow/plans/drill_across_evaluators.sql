-- Evaluations, failed reviews and workload per examiner, each from its own table.
WITH {staged_evaluation_rows}
SELECT npi AS evaluator_npi,
       (SELECT count(DISTINCT evaluation_id) FROM staged_evaluation s WHERE trim(s.evaluator_npi) = npi) AS evaluations,
       (SELECT avg(evaluation_duration_minutes) FROM staged_evaluation s WHERE trim(s.evaluator_npi) = npi) AS mean_duration_minutes,
       (SELECT avg(report_completeness_score) FROM staged_evaluation s WHERE trim(s.evaluator_npi) = npi) AS mean_completeness,
       (SELECT count(DISTINCT qa_event_id) FROM qa_event_extracts q WHERE review_outcome = 'DEFICIENCY_FOUND' AND evaluation_id IN
            (SELECT evaluation_id FROM staged_evaluation s WHERE trim(s.evaluator_npi) = npi)) AS qa_failures,
       (SELECT avg(100.0 * examiner_current_workload / nullif(examiner_current_workload + examiner_available_capacity, 0))
        FROM assignment_events a WHERE trim(a.evaluator_npi) = npi) AS mean_utilization_pct
FROM (SELECT DISTINCT trim(evaluator_npi) AS npi FROM evaluator_extracts WHERE evaluator_npi IS NOT NULL)
