-- Coverage gap per state of staged veterans (state from the newest OMS row when present
-- there, else VEMS): veterans, those whose SSN appears in an evaluation, and the rest.
WITH keyed AS (
    SELECT *, NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS ssn FROM veteran_extracts
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ssn, source_system
                                     ORDER BY extraction_timestamp DESC, source_record_id DESC) AS rn
        FROM keyed WHERE ssn IS NOT NULL AND source_system IN ('OMS', 'VEMS'))
    WHERE rn = 1
), staged AS (
    SELECT k.ssn, upper(NULLIF(trim(coalesce(o.state, v.state)), '')) AS state
    FROM (SELECT DISTINCT ssn FROM newest) k
    LEFT JOIN newest o ON o.ssn = k.ssn AND o.source_system = 'OMS'
    LEFT JOIN newest v ON v.ssn = k.ssn AND v.source_system = 'VEMS'
), evaluated AS (
    SELECT DISTINCT NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS ssn FROM evaluation_extracts
)
SELECT s.state, count(*) AS veterans,
       count(*) FILTER (WHERE e.ssn IS NOT NULL) AS with_evaluation,
       count(*) FILTER (WHERE e.ssn IS NULL) AS without_evaluation
FROM staged s LEFT JOIN evaluated e ON e.ssn = s.ssn
GROUP BY s.state
