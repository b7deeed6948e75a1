-- Current state of every exam request.
WITH {request_state}
SELECT exam_request_id, request_status, request_priority, request_type, required_specialty, facility_code, veteran_ssn,
       request_received_date, assignment_date, appointment_scheduled_date, exam_completed_date, request_closed_date,
       condition_count, condition_count > 3 AS is_complex, urgency, days_to_assignment, days_to_scheduling, cycle_days,
       sla_days_allowed, sla_met, sla_variance_days
FROM req_sla
