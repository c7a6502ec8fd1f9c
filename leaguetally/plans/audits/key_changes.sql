WITH rulings AS (
    SELECT * FROM answer_keys
    WHERE question_number IS NOT NULL
    QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY league_id, week, question_number)
), steps AS (
    SELECT league_id, week, lag(week) OVER (PARTITION BY league_id ORDER BY week) AS previous_week
    FROM (SELECT DISTINCT league_id, week FROM answer_keys)
), compared AS (
    SELECT * FROM steps JOIN (SELECT DISTINCT league_id, question_number FROM rulings) USING (league_id)
    WHERE previous_week IS NOT NULL
)
SELECT c.*, CASE WHEN o.week IS NULL THEN 'added' WHEN n.week IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.points AS old_points, n.points AS new_points, o.included AS old_included, n.included AS new_included,
       o.multiple_answers AS old_multiple_answers, n.multiple_answers AS new_multiple_answers,
       o.correct_answer AS old_correct_answer, n.correct_answer AS new_correct_answer
FROM compared c
LEFT JOIN rulings o ON o.league_id = c.league_id AND o.question_number = c.question_number AND o.week = c.previous_week
LEFT JOIN rulings n ON n.league_id = c.league_id AND n.question_number = c.question_number AND n.week = c.week
WHERE (o.week IS NULL, o.points, o.included, o.multiple_answers, o.correct_answer)
    IS DISTINCT FROM (n.week IS NULL, n.points, n.included, n.multiple_answers, n.correct_answer)
