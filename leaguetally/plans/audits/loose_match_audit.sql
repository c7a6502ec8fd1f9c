-- uses: plain_marks
SELECT league_id, week, question_number, answer_text, count(*) AS answers, coalesce(sum(score), 0) AS points_awarded
FROM plain_marks
WHERE correct AND multiple_answers AND (answer_text = '' OR NOT list_contains(items, answer_text))
GROUP BY ALL
