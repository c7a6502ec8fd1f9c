-- uses: answers_with_key
SELECT * EXCLUDE (points, included, multiple_answers),
       contains(regexp_replace(lower(correct_answer), '[[:punct:]]', '', 'g'),
                regexp_replace(lower(answer), '[[:punct:]]', '', 'g')) AS matches
FROM answers_with_key
WHERE multiple_answers
