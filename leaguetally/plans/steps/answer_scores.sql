-- uses: newest_detail
SELECT league_id, week, submission_id, question_number, answer_part, correct, points, score FROM newest_detail
