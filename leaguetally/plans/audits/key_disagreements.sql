WITH rulings AS (
    SELECT DISTINCT league_id, week, question_number, correct_answer
    FROM answer_keys
    WHERE included AND NOT multiple_answers AND question_number IS NOT NULL AND correct_answer IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY week, question_number, correct_answer) AS leagues_same FROM rulings
)
SELECT league_id, week, question_number, correct_answer, first(correct_answer) OVER usual AS usual_answer,
       leagues_same, first(leagues_same) OVER usual AS leagues_usual
FROM counted
WINDOW usual AS (PARTITION BY week, question_number ORDER BY leagues_same DESC, correct_answer)
QUALIFY correct_answer <> usual_answer
