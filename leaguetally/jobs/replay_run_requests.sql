-- uses: weekly_standings
WITH served AS (
    SELECT * FROM weekly_standings JOIN (
        SELECT league_id, week, arg_max(run_id, (requested_at, run_id)) AS run_id
        FROM run_requests
        WHERE week >= 1
        GROUP BY ALL
    ) USING (league_id, week)
)
SELECT n.* EXCLUDE (run_id), p.rank - n.rank AS movement, n.run_id
FROM served n
LEFT JOIN served p ON p.league_id = n.league_id AND p.team = n.team AND p.pay_type = n.pay_type AND p.week = n.week - 1
