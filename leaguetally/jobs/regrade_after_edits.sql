-- uses: weekly_standings, stream_regrade
WITH sides AS (
    SELECT *, false AS edited FROM weekly_standings SEMI JOIN key_edits USING (league_id, week)
    UNION ALL
    SELECT *, true FROM stream_regrade
)
SELECT league_id, week, team, pay_type,
       max(score) FILTER (NOT edited) AS old_score, max(score) FILTER (edited) AS new_score,
       max(rank) FILTER (NOT edited) AS old_rank, max(rank) FILTER (edited) AS new_rank
FROM sides
GROUP BY ALL
HAVING old_score IS DISTINCT FROM new_score OR old_rank IS DISTINCT FROM new_rank
