-- Request type by current status count matrix.
WITH {request_state}
SELECT request_type,
       count(*) FILTER (WHERE request_status = 'RECEIVED') AS received,
       count(*) FILTER (WHERE request_status = 'ELIGIBLE') AS eligible,
       count(*) FILTER (WHERE request_status = 'ASSIGNED') AS assigned,
       count(*) FILTER (WHERE request_status = 'SCHEDULED') AS scheduled,
       count(*) FILTER (WHERE request_status = 'EXAM_SCHEDULED') AS exam_scheduled,
       count(*) FILTER (WHERE request_status = 'EXAM_COMPLETED') AS exam_completed,
       count(*) FILTER (WHERE request_status = 'CLOSED') AS closed,
       count(*) FILTER (WHERE request_status = 'CANCELLED') AS cancelled
FROM req_sla GROUP BY request_type
