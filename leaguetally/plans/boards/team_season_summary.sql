-- uses: weekly_standings, rank_movement
WITH runs AS (
    SELECT league_id, team, pay_type,
           week - row_number() OVER (PARTITION BY league_id, team, pay_type ORDER BY week) AS run
    FROM rank_movement
    WHERE movement > 0
), climbs AS (
    SELECT league_id, team, pay_type, max(weeks) AS longest
    FROM (SELECT *, count(*) AS weeks FROM runs GROUP BY ALL)
    GROUP BY ALL
), falls AS (
    SELECT league_id, team, pay_type, count(*) AS drops FROM rank_movement WHERE score_change < 0 GROUP BY ALL
)
SELECT league_id, team, pay_type, count(*)::INT AS weeks, min(rank) AS best_rank, max(rank) AS worst_rank,
       arg_max(rank, week) AS final_rank, arg_max_null(score, week) AS final_score,
       (count(score) FILTER (rank = 1))::INT AS weeks_leading,
       coalesce(max(longest), 0)::INT AS longest_climb, coalesce(max(drops), 0)::INT AS score_drops
FROM weekly_standings
LEFT JOIN climbs USING (league_id, team, pay_type)
LEFT JOIN falls USING (league_id, team, pay_type)
GROUP BY ALL
