-- uses: reshape_responses
SELECT DISTINCT league_id, submission_id, received_at, team, pay_type, answer, question_number, answer_part
FROM reshape_responses JOIN (SELECT DISTINCT submission_id, received_at FROM submissions) USING (submission_id)
