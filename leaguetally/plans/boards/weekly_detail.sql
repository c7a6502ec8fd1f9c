-- uses: reshape_responses
SELECT league_id, week, submission_id, question_number, answer_part, team, pay_type, answer,
       points, included, multiple_answers, correct_answer,
       CASE WHEN included IS NULL OR multiple_answers IS NULL THEN NULL
            WHEN NOT included THEN false
            WHEN NOT multiple_answers THEN answer IS NOT DISTINCT FROM correct_answer
            ELSE contains(regexp_replace(lower(correct_answer), '[[:punct:]]', '', 'g'),
                          regexp_replace(lower(answer), '[[:punct:]]', '', 'g'))
       END AS correct,
       CASE WHEN correct IS NULL OR points IS NULL THEN NULL WHEN correct THEN points ELSE 0 END AS score
FROM reshape_responses
JOIN (SELECT DISTINCT league_id, week FROM answer_keys) USING (league_id)
LEFT JOIN answer_keys USING (league_id, week, question_number)
