WITH RECURSIVE {request_state},
ev AS (
  SELECT a.*, m.standard_code AS status
  FROM appointment_extracts a
  LEFT JOIN (SELECT DISTINCT source_system, source_code, standard_code FROM code_mappings
             WHERE category = 'APPOINTMENT_STATUS' AND active_flag) m
    ON m.source_system = a.source_system AND m.source_code = a.appointment_status
),
newest AS (
  SELECT DISTINCT ON (appointment_id) appointment_id, exam_request_id, facility_code, scheduled_date, appointment_date
  FROM ev ORDER BY appointment_id, extraction_timestamp DESC, (source_system = 'OMS') DESC, source_record_id
),
flags AS (
  SELECT appointment_id, coalesce(bool_or(status = 'CONFIRMED'), false) AS confirmed_flag,
         coalesce(bool_or(status = 'COMPLETED'), false) AS completed_flag,
         coalesce(bool_or(status = 'CANCELLED'), false) AS cancelled_flag,
         coalesce(bool_or(status = 'NO_SHOW'), false) OR coalesce(bool_or(no_show_flag), false) AS no_show_flag,
         max(cancelled_date) FILTER (status = 'CANCELLED') AS cancelled_date
  FROM ev GROUP BY 1
),
links AS (
  SELECT DISTINCT ON (appointment_id) appointment_id AS id, previous_appointment_id AS prev
  FROM ev WHERE previous_appointment_id IS NOT NULL ORDER BY appointment_id, extraction_timestamp DESC, source_record_id DESC
),
walks AS (
  SELECT appointment_id AS start, [appointment_id] AS path FROM newest
  UNION ALL
  SELECT w.start, list_append(w.path, l.prev) FROM walks w JOIN links l ON l.id = w.path[-1] AND NOT list_contains(w.path, l.prev)
),
depths AS (SELECT start, max(len(path)) - 1 AS depth FROM walks GROUP BY 1),
after AS (SELECT prev, min(id) AS new_id FROM links GROUP BY 1)
SELECT n.appointment_id, n.exam_request_id, n.facility_code, n.scheduled_date, n.appointment_date, f.confirmed_flag, f.completed_flag,
       f.cancelled_flag, f.no_show_flag, date_diff('day', f.cancelled_date, n.appointment_date) AS cancellation_notice_days,
       d.depth > 0 AS rescheduled_flag, d.depth AS reschedule_count, a.new_id AS new_appointment_id,
       date_diff('day', r.request_received_date, n.appointment_date) AS total_wait_days
FROM newest n JOIN flags f USING (appointment_id) JOIN depths d ON d.start = n.appointment_id
LEFT JOIN after a ON a.prev = n.appointment_id
LEFT JOIN req_agg r USING (exam_request_id)
