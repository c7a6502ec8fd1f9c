-- uses: weekly_standings
SELECT ['league_pay_type', 'league', 'pay_type', 'all'][grouping(league_id, pay_type) + 1] AS level,
       week, league_id, pay_type, count(*) AS teams, count(score) AS scored_teams,
       min(score) AS min_score, avg(score) AS mean_score, median(score) AS median_score, max(score) AS max_score
FROM weekly_standings
GROUP BY week, CUBE (league_id, pay_type)
