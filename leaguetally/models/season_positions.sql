-- uses: weekly_standings
WITH positions AS (
    SELECT *, (rank - 1) / count(*) OVER (PARTITION BY league_id, week) AS position FROM weekly_standings
)
SELECT league_id, team, pay_type, league_id % 3 = 0 AS held_out,
       max(position) FILTER (week = 3) AS position_now, max(position) FILTER (week = 6) AS position_final
FROM positions
GROUP BY ALL
HAVING position_now IS NOT NULL
