-- uses: reshape_responses, weekly_standings
WITH counted AS (
    SELECT league_id, question_number, answer_part, answer, count(*) AS picks FROM reshape_responses GROUP BY ALL
), crowd AS (
    SELECT league_id, question_number, answer_part,
           first(answer ORDER BY picks DESC, answer) FILTER (answer <> '') AS answer
    FROM counted
    GROUP BY ALL
), scores AS (
    SELECT league_id, week, round(sum(points * CASE
        WHEN included IS NULL OR multiple_answers IS NULL THEN NULL
        WHEN NOT included THEN false
        WHEN NOT multiple_answers THEN answer IS NOT DISTINCT FROM correct_answer
        ELSE contains(regexp_replace(lower(correct_answer), '[[:punct:]]', '', 'g'),
                      regexp_replace(lower(answer), '[[:punct:]]', '', 'g'))
    END::INT), 6) AS crowd_score
    FROM crowd JOIN answer_keys USING (league_id, question_number)
    GROUP BY ALL
)
SELECT league_id, week, crowd_score,
       (1 + count(score) FILTER (crowd_score IS NULL OR score > crowd_score))::INT AS crowd_rank, count(*) AS teams
FROM weekly_standings LEFT JOIN scores USING (league_id, week)
GROUP BY league_id, week, crowd_score
