-- uses: weekly_standings, open_questions
WITH gains AS (
    SELECT league_id, week, team, pay_type, sum(worth) AS points
    FROM reshape_responses JOIN open_questions USING (league_id, question_number)
    WHERE answer IS NOT NULL
    GROUP BY ALL
), teams AS (
    SELECT s.league_id, s.week, s.team, s.pay_type,
           coalesce(score, 0) AS score, coalesce(points, 0)::BIGINT AS open_points
    FROM weekly_standings s
    LEFT JOIN gains g ON g.league_id = s.league_id AND g.week = s.week
        AND g.team IS NOT DISTINCT FROM s.team AND g.pay_type IS NOT DISTINCT FROM s.pay_type
)
SELECT *, round(score + open_points, 6) AS best_case,
       best_case >= max(score) OVER (PARTITION BY league_id, week) AS in_contention
FROM teams
