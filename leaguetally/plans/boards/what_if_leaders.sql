-- uses: weekly_standings, open_questions
WITH held AS (
    SELECT league_id, question_number, answer, [team, pay_type] AS who, count(*) AS times
    FROM reshape_responses
    WHERE answer <> '' AND question_number NOT IN ('Q25', 'Q26')
    GROUP BY ALL
), teams AS (
    SELECT league_id, week, [team, pay_type] AS who, coalesce(score, 0) AS before,
           before = max(coalesce(score, 0)) OVER (PARTITION BY league_id, week) AS led
    FROM weekly_standings
), supposed AS (
    SELECT league_id, week, question_number, answer, times, led,
           round(before + worth * coalesce(times, 0), 6) AS after
    FROM (SELECT DISTINCT league_id, question_number, answer FROM held)
    JOIN open_questions USING (league_id, question_number)
    JOIN teams USING (league_id, week)
    LEFT JOIN held USING (league_id, question_number, answer, who)
), judged AS (
    SELECT *, after = max(after) OVER (PARTITION BY league_id, week, question_number, answer) AS leads FROM supposed
)
SELECT league_id, week, question_number, answer, count(times) AS teams_gaining, max(after) AS top_score,
       count(*) FILTER (leads) AS leaders, bool_or(leads <> led) AS lead_changes
FROM judged
GROUP BY ALL
