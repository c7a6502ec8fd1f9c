-- uses: split_cells
SELECT league_id, submission_id, trim(team, ' ') AS team, trim(pay_type, ' ') AS pay_type,
       trim(answer, ' ') AS answer, question_number, answer_part
FROM split_cells
