-- Requests whose latest veteran SSN, evaluator NPI or facility code appears in no row of
-- the matching entity extract; SSNs compared without dashes or spaces, other keys trimmed.
WITH {request_state},
req_keys AS (
    SELECT exam_request_id, 'VETERAN' AS missing_dimension,
           NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS missing_key FROM req_sla
    UNION ALL SELECT exam_request_id, 'EVALUATOR', trim(assigned_evaluator_npi) FROM req_sla
    UNION ALL SELECT exam_request_id, 'FACILITY', trim(facility_code) FROM req_sla
), known AS (
    SELECT 'VETERAN' AS dim, NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS k FROM veteran_extracts
    UNION SELECT 'EVALUATOR', trim(evaluator_npi) FROM evaluator_extracts
    UNION SELECT 'FACILITY', trim(facility_code) FROM facility_extracts
)
SELECT r.exam_request_id, r.missing_dimension, r.missing_key
FROM req_keys r
WHERE r.missing_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dim = r.missing_dimension AND k.k = r.missing_key)
