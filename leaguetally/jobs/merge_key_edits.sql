SELECT league_id, week, question_number, points, included, multiple_answers, correct_answer, edit_id
FROM key_edits
QUALIFY NOT removed
    AND row_number() OVER (PARTITION BY league_id, week, question_number ORDER BY edited_at DESC, edit_id DESC) = 1
UNION ALL
SELECT league_id, week, question_number, points, included, multiple_answers, correct_answer, NULL
FROM answer_keys ANTI JOIN key_edits USING (league_id, week, question_number)
