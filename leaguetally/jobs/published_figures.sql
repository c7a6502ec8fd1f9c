-- uses: weekly_standings, season_run
WITH records AS (
    SELECT league_id, team, pay_type, last_week, movement, (row_number() OVER (
        PARTITION BY league_id
        ORDER BY [rank_1, rank_2, rank_3, rank_4, rank_5, rank_6][last_week], team NULLS LAST, pay_type NULLS LAST
    ))::INT AS record_no
    FROM season_run
), weeks AS (
    SELECT r.*, week, rank, score, week = last_week OR (r.team IS NOT NULL AND r.pay_type IS NOT NULL) AS shown
    FROM records r
    JOIN weekly_standings s ON s.league_id = r.league_id
        AND s.team IS NOT DISTINCT FROM r.team AND s.pay_type IS NOT DISTINCT FROM r.pay_type
    WHERE week BETWEEN 1 AND 6
)
SELECT league_id, record_no, team, pay_type, week, if(shown, rank, NULL) AS rank, if(shown, score, NULL) AS score,
       if(week = last_week, movement, NULL) AS movement, week = last_week AND week > 1 AS has_movement
FROM weeks
