-- uses: newest_standings, newest_weeks
WITH targets AS (
    SELECT league_id, trim(arg_max_null(correct_answer, sheet_row), ' ') AS target
    FROM answer_keys JOIN newest_weeks USING (league_id, week)
    WHERE question_number = 'Q48'
    GROUP BY league_id
), misses AS (
    SELECT league_id, trim(team, ' ') AS team, trim(pay_type, ' ') AS pay_type,
           min(abs(try_cast(q48 AS INT) - try_cast(target AS INT))) AS miss
    FROM submissions JOIN targets USING (league_id)
    WHERE regexp_full_match(trim(q48, ' '), '\d{1,9}') AND regexp_full_match(target, '\d{1,9}')
    GROUP BY ALL
)
SELECT s.league_id, s.week, s.team, s.pay_type, s.rank, miss,
       (rank() OVER (PARTITION BY s.league_id ORDER BY s.rank, miss NULLS LAST))::INT AS final_rank
FROM newest_standings s
LEFT JOIN misses m
    ON m.league_id = s.league_id AND m.team IS NOT DISTINCT FROM s.team AND m.pay_type IS NOT DISTINCT FROM s.pay_type
