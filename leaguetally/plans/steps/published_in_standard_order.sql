-- uses: read_previous_results
SELECT n.league_id, n.record_no, n.team, n.pay_type, n.week, n.rank, n.movement, n.score,
       p.rank AS previous_rank, p.score AS previous_score
FROM read_previous_results n
LEFT JOIN read_previous_results p ON p.league_id = n.league_id AND p.record_no = n.record_no AND p.week = n.week - 1
QUALIFY n.week = max(n.week) OVER (PARTITION BY n.league_id)
