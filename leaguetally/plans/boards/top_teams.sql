-- uses: weekly_standings
SELECT league_id, week, pay_type, team, (rank() OVER board)::INT AS board_rank, rank AS league_rank, score,
       round(max(score) OVER board - score, 6) AS points_behind
FROM weekly_standings
WHERE score IS NOT NULL
WINDOW board AS (PARTITION BY league_id, week, pay_type ORDER BY score DESC)
QUALIFY board_rank <= 10
