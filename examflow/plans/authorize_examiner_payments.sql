-- Payment decision per evaluation and examiner.
WITH {staged_evaluation_rows},
owed AS (SELECT evaluation_id, trim(evaluator_npi) AS npi, sum(evaluation_cost_amount) AS amount FROM staged_evaluation GROUP BY ALL),
facts AS (
    SELECT o.*, (SELECT max(report_delivered_to_va_date) FROM evaluation_extracts e WHERE e.evaluation_id = o.evaluation_id) AS delivered,
           EXISTS (FROM qa_event_extracts q WHERE q.evaluation_id = o.evaluation_id AND review_outcome = 'APPROVED') AS approved,
           (SELECT max(license_expiration_date) FROM evaluator_extracts v WHERE trim(v.evaluator_npi) = o.npi) AS licensed_until
    FROM owed o
),
held AS (
    SELECT *, CASE WHEN NOT approved THEN 'NOT_APPROVED' WHEN delivered IS NULL THEN 'NOT_DELIVERED'
                   WHEN coalesce(licensed_until < delivered, true) THEN 'CREDENTIALS_EXPIRED' END AS hold_reason
    FROM facts
)
SELECT evaluation_id, npi AS evaluator_npi, amount, delivered AS delivered_date,
       CASE WHEN hold_reason IS NULL THEN 'AUTHORIZED' ELSE 'HELD' END AS payment_status, hold_reason
FROM held
