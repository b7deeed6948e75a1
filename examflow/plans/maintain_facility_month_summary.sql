-- Evaluations per facility and month, counted afresh.
WITH {staged_evaluation_rows}
SELECT facility_code, date_trunc('month', evaluation_date)::DATE AS month, count(DISTINCT evaluation_id) AS evaluations,
       count(*) AS evaluated_conditions, avg(report_completeness_score) AS avg_completeness
FROM staged_evaluation GROUP BY 1, 2
