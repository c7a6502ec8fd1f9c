-- uses: newest_detail
WITH candidates AS (
    SELECT DISTINCT league_id, question_number, correct, submission_id, answer_part, answer
    FROM newest_detail
    WHERE question_number IN ('Q25', 'Q26') AND answer <> ''
)
SELECT league_id, question_number, correct,
       (row_number() OVER (
           PARTITION BY league_id, question_number, correct ORDER BY sha256(submission_id || ':' || answer_part)
       ))::INT AS draw,
       submission_id, answer_part, answer
FROM candidates
QUALIFY draw <= 5
