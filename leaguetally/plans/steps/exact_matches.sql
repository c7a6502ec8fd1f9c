-- uses: answers_with_key
SELECT * EXCLUDE (points, included, multiple_answers), answer IS NOT DISTINCT FROM correct_answer AS matches
FROM answers_with_key
WHERE NOT multiple_answers
