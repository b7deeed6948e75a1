-- SSN crosswalk: one master per cleaned SSN with each source's newest record.
WITH k AS (
    SELECT *, NULLIF(regexp_replace(veteran_ssn, '[-\s]', '', 'g'), '') AS ssn FROM veteran_extracts
),
per AS (
    SELECT ssn,
           first(source_record_id ORDER BY extraction_timestamp DESC, source_record_id DESC) FILTER (WHERE source_system = 'OMS') AS oms_record_id,
           first(source_record_id ORDER BY extraction_timestamp DESC, source_record_id DESC) FILTER (WHERE source_system = 'VEMS') AS vems_record_id,
           bool_or(source_system = 'OMS') AS has_oms, bool_or(source_system = 'VEMS') AS has_vems
    FROM k WHERE ssn IS NOT NULL GROUP BY ssn
)
SELECT ssn AS master_veteran_id, oms_record_id, vems_record_id,
       CASE WHEN has_oms AND has_vems THEN 'SSN_EXACT_MATCH' WHEN has_oms THEN 'SSN_OMS_ONLY' ELSE 'SSN_VEMS_ONLY' END AS match_method,
       CAST(CASE WHEN has_oms AND has_vems THEN 100 ELSE 90 END AS DECIMAL(5,2)) AS match_confidence
FROM per
