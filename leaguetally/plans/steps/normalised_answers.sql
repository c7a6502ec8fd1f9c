-- uses: reshape_responses
SELECT submission_id, league_id, question_number, answer_part, answer,
       regexp_replace(lower(answer), '[[:punct:]]', '', 'g') AS normalised
FROM reshape_responses
WHERE question_number IN ('Q25', 'Q26')
