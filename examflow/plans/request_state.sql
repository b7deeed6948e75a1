-- Current state of every exam request (newest row; milestones newest non-NULL), as CTEs.
req_rows AS (
    SELECT *, CASE WHEN source_system = 'OMS' THEN 1 ELSE 0 END AS oms_rank FROM exam_request_extracts
),
req_agg AS (
    SELECT
        exam_request_id,
        first(source_system ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS src,
        first(request_status ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS request_status,
        first(request_priority ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS request_priority,
        first(request_type ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS request_type,
        first(required_specialty ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS required_specialty,
        first(facility_code ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS facility_code,
        first(sla_days_allowed ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS sla_days_allowed,
        first(requires_specialist_flag ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS specialist,
        first(requested_conditions ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) AS conditions,
        first(request_received_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE request_received_date IS NOT NULL) AS request_received_date,
        first(eligibility_confirmed_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE eligibility_confirmed_date IS NOT NULL) AS eligibility_confirmed_date,
        first(assignment_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE assignment_date IS NOT NULL) AS assignment_date,
        first(appointment_scheduled_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE appointment_scheduled_date IS NOT NULL) AS appointment_scheduled_date,
        first(scheduled_exam_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE scheduled_exam_date IS NOT NULL) AS scheduled_exam_date,
        first(exam_completed_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE exam_completed_date IS NOT NULL) AS exam_completed_date,
        first(request_closed_date ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE request_closed_date IS NOT NULL) AS request_closed_date,
        first(veteran_ssn ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE veteran_ssn IS NOT NULL) AS veteran_ssn,
        first(assigned_evaluator_npi ORDER BY extraction_timestamp DESC, oms_rank DESC, source_record_id DESC) FILTER (WHERE assigned_evaluator_npi IS NOT NULL) AS assigned_evaluator_npi
    FROM req_rows
    GROUP BY exam_request_id
),
active_codes AS (
    SELECT source_system, source_code, category, max(standard_code) AS std
    FROM code_mappings WHERE active_flag GROUP BY source_system, source_code, category
),
req_state AS (
    SELECT
        a.exam_request_id,
        NULLIF(upper(trim(a.request_status)), '') AS request_status,
        NULLIF(upper(trim(a.request_priority)), '') AS request_priority,
        mt.std AS request_type,
        ms.std AS required_specialty,
        a.facility_code, a.veteran_ssn, a.request_received_date, a.eligibility_confirmed_date, a.assignment_date,
        a.appointment_scheduled_date, a.scheduled_exam_date, a.exam_completed_date, a.request_closed_date,
        CAST(len(list_filter(list_transform(string_split(coalesce(a.conditions, ''), ','), lambda x: trim(x)), lambda x: length(x) > 0)) AS INTEGER) AS condition_count,
        CASE WHEN NULLIF(upper(trim(a.request_priority)), '') = 'URGENT' AND coalesce(a.specialist, false) THEN 'CRITICAL'
             WHEN NULLIF(upper(trim(a.request_priority)), '') = 'URGENT' OR coalesce(a.specialist, false) THEN 'HIGH'
             ELSE 'STANDARD' END AS urgency,
        CAST(date_diff('day', a.request_received_date, a.assignment_date) AS INTEGER) AS days_to_assignment,
        CAST(date_diff('day', a.request_received_date, a.appointment_scheduled_date) AS INTEGER) AS days_to_scheduling,
        CAST(date_diff('day', a.request_received_date, coalesce(a.request_closed_date, DATE '{as_of}')) AS INTEGER) AS cycle_days,
        a.sla_days_allowed,
        a.assigned_evaluator_npi
    FROM req_agg a
    LEFT JOIN active_codes mt ON mt.category = 'REQUEST_TYPE' AND mt.source_system = a.src AND mt.source_code = a.request_type
    LEFT JOIN active_codes ms ON ms.category = 'SPECIALTY' AND ms.source_system = a.src AND ms.source_code = a.required_specialty
),
req_sla AS (
    SELECT *,
        CASE WHEN request_closed_date IS NOT NULL AND sla_days_allowed IS NOT NULL THEN cycle_days <= sla_days_allowed END AS sla_met,
        CASE WHEN request_closed_date IS NOT NULL AND sla_days_allowed IS NOT NULL THEN CAST(cycle_days - sla_days_allowed AS INTEGER) END AS sla_variance_days
    FROM req_state
),
stage_hours AS (
    SELECT exam_request_id, request_received_date, facility_code,
        date_diff('day', request_received_date, eligibility_confirmed_date) * 24 AS validation_hours,
        date_diff('day', eligibility_confirmed_date, assignment_date) * 24 AS queue_wait_hours,
        date_diff('day', assignment_date, appointment_scheduled_date) * 24 AS scheduling_hours,
        date_diff('day', appointment_scheduled_date, scheduled_exam_date) * 24 AS appointment_wait_hours,
        date_diff('day', exam_completed_date, request_closed_date) * 24 AS qa_review_hours
    FROM req_sla
),
stage_class AS (
    SELECT *,
        greatest(coalesce(validation_hours, 0), coalesce(queue_wait_hours, 0), coalesce(scheduling_hours, 0),
                 coalesce(appointment_wait_hours, 0), coalesce(qa_review_hours, 0)) AS mx
    FROM stage_hours
),
stage_primary AS (
    SELECT exam_request_id, validation_hours, queue_wait_hours, scheduling_hours, appointment_wait_hours, qa_review_hours,
        CASE WHEN coalesce(queue_wait_hours, 0) = mx THEN 'QUEUE_WAIT'
             WHEN coalesce(qa_review_hours, 0) = mx THEN 'QA_REVIEW'
             WHEN coalesce(scheduling_hours, 0) = mx THEN 'SCHEDULING'
             WHEN coalesce(appointment_wait_hours, 0) = mx THEN 'APPOINTMENT_WAIT'
             ELSE 'VALIDATION' END AS primary_stage,
        mx AS primary_hours,
        CASE WHEN coalesce(queue_wait_hours, 0) = mx OR coalesce(qa_review_hours, 0) = mx OR coalesce(validation_hours, 0) = mx THEN 'INTERNAL'
             WHEN coalesce(appointment_wait_hours, 0) = mx THEN 'EXTERNAL' ELSE 'MIXED' END AS bottleneck_type,
        CAST((CASE WHEN validation_hours > 48 THEN 1 ELSE 0 END) + (CASE WHEN queue_wait_hours > 72 THEN 1 ELSE 0 END)
           + (CASE WHEN scheduling_hours > 48 THEN 1 ELSE 0 END) + (CASE WHEN appointment_wait_hours > 168 THEN 1 ELSE 0 END)
           + (CASE WHEN qa_review_hours > 72 THEN 1 ELSE 0 END) AS INTEGER) AS flag_count
    FROM stage_class
)
