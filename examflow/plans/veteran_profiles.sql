-- Staged veteran profiles: identity fields from OMS when present, else VEMS, with the
-- business key, display name, address, age and tenure at the reference date, the rating
-- category in force and the priority group's copay terms.
WITH keyed AS (
    SELECT *, NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS ssn FROM veteran_extracts
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ssn, source_system
                                     ORDER BY extraction_timestamp DESC, source_record_id DESC) AS rn
        FROM keyed WHERE ssn IS NOT NULL AND source_system IN ('OMS', 'VEMS'))
    WHERE rn = 1
), pairs AS (
    SELECT k.ssn, o.veteran_va_id AS o_va, v.veteran_va_id AS v_va,
           coalesce(o.last_name, v.last_name) AS last_name, coalesce(o.first_name, v.first_name) AS first_name,
           coalesce(o.middle_name, v.middle_name) AS middle_name, coalesce(o.address_line1, v.address_line1) AS addr,
           coalesce(o.city, v.city) AS city, coalesce(o.state, v.state) AS state, coalesce(o.zip_code, v.zip_code) AS zip,
           coalesce(o.date_of_birth, v.date_of_birth) AS dob, coalesce(o.service_start_date, v.service_start_date) AS s_start,
           coalesce(o.service_end_date, v.service_end_date) AS s_end,
           coalesce(o.disability_rating, v.disability_rating) AS raw_rating,
           coalesce(o.service_connected_flag, v.service_connected_flag) AS connected,
           coalesce(o.combat_veteran_flag, v.combat_veteran_flag) AS combat
    FROM (SELECT DISTINCT ssn FROM newest) k
    LEFT JOIN newest o ON o.ssn = k.ssn AND o.source_system = 'OMS'
    LEFT JOIN newest v ON v.ssn = k.ssn AND v.source_system = 'VEMS'
), profiled AS (
    SELECT coalesce(NULLIF(trim(coalesce(o_va, v_va)), ''), 'SSN-' || ssn) AS veteran_id,
           ssn AS veteran_ssn,
           upper(NULLIF(trim(last_name), '')) || ', ' || upper(NULLIF(trim(first_name), ''))
               || coalesce(' ' || substr(upper(NULLIF(trim(middle_name), '')), 1, 1) || '.', '') AS full_name,
           concat_ws(', ', NULLIF(trim(addr), ''), NULLIF(trim(city), ''), NULLIF(trim(state), ''),
                     NULLIF(trim(NULLIF(regexp_replace(zip, '[^0-9-]', '', 'g'), '')), '')) AS full_address,
           year(DATE '{as_of}') - year(dob) AS age,
           CAST(round(date_diff('day', s_start, coalesce(s_end, DATE '{as_of}')) / 365.25, 2) AS DECIMAL(5, 2))
               AS years_of_service,
           CASE WHEN raw_rating BETWEEN 0 AND 100 THEN raw_rating END AS disability_rating,
           connected, combat
    FROM pairs
), grouped AS (
    SELECT *, CASE WHEN coalesce(connected, false) AND disability_rating >= 50 THEN 1
                   WHEN coalesce(connected, false) AND disability_rating BETWEEN 30 AND 40 THEN 2
                   WHEN coalesce(connected, false) AND disability_rating BETWEEN 10 AND 20 THEN 3
                   WHEN coalesce(combat, false) THEN 6
                   ELSE 8 END AS priority_group
    FROM profiled
), bands(lo, hi, rating_category, benefit_tier) AS (
    VALUES (0, 0, '0%', 'NONE'), (10, 30, '10-30%', 'LOW'), (40, 60, '40-60%', 'MODERATE'),
           (70, 90, '70-90%', 'HIGH'), (100, 100, '100%', 'FULL')
), terms(pg, priority_group_name, copay_required, income_limits_apply, pharmacy_copay_tier, inpatient_copay_tier) AS (
    VALUES (1, 'Priority Group 1', false, false, 'EXEMPT', 'EXEMPT'), (2, 'Priority Group 2', false, false, 'EXEMPT', 'EXEMPT'),
           (3, 'Priority Group 3', false, false, 'EXEMPT', 'EXEMPT'), (4, 'Priority Group 4', false, false, 'EXEMPT', 'EXEMPT'),
           (5, 'Priority Group 5', true, true, 'TIER_1', 'TIER_1'), (6, 'Priority Group 6', true, true, 'TIER_2', 'TIER_2'),
           (7, 'Priority Group 7', true, true, 'TIER_3', 'TIER_3'), (8, 'Priority Group 8', true, true, 'TIER_4', 'TIER_4')
)
SELECT g.veteran_id, g.veteran_ssn, g.full_name, g.full_address, g.age, g.years_of_service, g.disability_rating,
       g.priority_group, b.rating_category, b.benefit_tier, t.priority_group_name, t.copay_required,
       t.income_limits_apply, t.pharmacy_copay_tier, t.inpatient_copay_tier
FROM grouped g
LEFT JOIN bands b ON g.disability_rating BETWEEN b.lo AND b.hi
LEFT JOIN terms t ON g.priority_group = t.pg
