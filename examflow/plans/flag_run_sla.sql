-- Job runs flagged against the duration target of their layer.
SELECT execution_id, pipeline_name,
       CAST(CASE pipeline_layer WHEN 'RAW' THEN 30 WHEN 'STAGING' THEN 45 WHEN 'DIMENSION' THEN 15 WHEN 'FACT' THEN 60
            WHEN 'MART' THEN 30 ELSE 60 END AS INTEGER) AS target_minutes,
       duration_minutes > CASE pipeline_layer WHEN 'RAW' THEN 30 WHEN 'STAGING' THEN 45 WHEN 'DIMENSION' THEN 15
            WHEN 'FACT' THEN 60 WHEN 'MART' THEN 30 ELSE 60 END AS breached
FROM run_history
