SELECT run_id, league_id, week, requested_at,
       timezone('America/Los_Angeles', timezone('UTC', requested_at))::DATE AS archive_date
FROM run_requests
