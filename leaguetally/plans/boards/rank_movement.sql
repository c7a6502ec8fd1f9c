-- uses: weekly_standings
SELECT n.league_id, n.week, n.team, n.pay_type, n.rank, p.rank AS previous_rank,
       p.rank - n.rank AS movement, round(n.score - p.score, 6) AS score_change
FROM weekly_standings n
LEFT JOIN weekly_standings p
    ON p.league_id = n.league_id AND p.team = n.team AND p.pay_type = n.pay_type AND p.week = n.week - 1
WHERE n.week > 1
