-- uses: newest_standings
SELECT n.league_id, n.week, n.team, n.pay_type, count(*) AS entries, n.rank, n.score
FROM newest_standings n
JOIN submissions s ON s.league_id = n.league_id
    AND trim(s.team, ' ') IS NOT DISTINCT FROM n.team AND trim(s.pay_type, ' ') IS NOT DISTINCT FROM n.pay_type
GROUP BY ALL
