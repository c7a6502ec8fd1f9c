-- uses: weekly_standings
SELECT league_id, week, team, pay_type, score,
       rank() OVER (PARTITION BY week ORDER BY score DESC NULLS LAST) AS overall_rank,
       (overall_rank - 1) / count(*) OVER (PARTITION BY week) AS share_ahead
FROM weekly_standings
