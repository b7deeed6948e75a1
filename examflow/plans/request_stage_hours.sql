-- Hours per stage, primary bottleneck stage, type and flag count per exam request.
WITH {request_state}
SELECT * FROM stage_primary
