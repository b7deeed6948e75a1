-- Late-arriving request rows per arrival day and source.
WITH d AS (SELECT DISTINCT * FROM exam_request_extracts),
l AS (
    SELECT source_system, CAST(extraction_timestamp AS DATE) AS arrival_date,
           date_diff('day', greatest(request_received_date, eligibility_confirmed_date, assignment_date,
                     appointment_scheduled_date, scheduled_exam_date, exam_completed_date, request_closed_date),
                     CAST(extraction_timestamp AS DATE)) AS days_late
    FROM d
)
SELECT arrival_date, source_system, count(*) AS late_rows, avg(days_late) AS mean_days_late,
       CAST(max(days_late) AS INTEGER) AS max_days_late, count(*) > 50 AS alert
FROM l WHERE days_late > 7 GROUP BY arrival_date, source_system
