-- Enrolment priority group per staged veteran: each field from the SSN's newest OMS row
-- when present there, else the newest VEMS row; first rule that holds, NULLs fail a rule.
WITH keyed AS (
    SELECT *, NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS ssn FROM veteran_extracts
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ssn, source_system
                                     ORDER BY extraction_timestamp DESC, source_record_id DESC) AS rn
        FROM keyed WHERE ssn IS NOT NULL AND source_system IN ('OMS', 'VEMS'))
    WHERE rn = 1
), picked AS (
    SELECT k.ssn,
           CASE WHEN coalesce(o.disability_rating, v.disability_rating) BETWEEN 0 AND 100
                THEN coalesce(o.disability_rating, v.disability_rating) END AS rating,
           coalesce(o.service_connected_flag, v.service_connected_flag) AS connected,
           coalesce(o.combat_veteran_flag, v.combat_veteran_flag) AS combat
    FROM (SELECT DISTINCT ssn FROM newest) k
    LEFT JOIN newest o ON o.ssn = k.ssn AND o.source_system = 'OMS'
    LEFT JOIN newest v ON v.ssn = k.ssn AND v.source_system = 'VEMS'
)
SELECT ssn AS veteran_ssn,
       CASE WHEN coalesce(connected, false) AND rating >= 50 THEN 1
            WHEN coalesce(connected, false) AND rating BETWEEN 30 AND 40 THEN 2
            WHEN coalesce(connected, false) AND rating BETWEEN 10 AND 20 THEN 3
            WHEN coalesce(combat, false) THEN 6
            ELSE 8 END AS priority_group
FROM picked
