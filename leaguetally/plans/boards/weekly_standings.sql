-- uses: weekly_detail
SELECT league_id, week, team, pay_type,
       (rank() OVER (PARTITION BY league_id, week ORDER BY score DESC NULLS LAST))::INT AS rank, score
FROM (SELECT league_id, week, team, pay_type, round(sum(score), 6) AS score FROM weekly_detail GROUP BY ALL)
