-- uses: read_form_exports
WITH cells AS (
    SELECT league_id, record_no, team, pay_type, unnest(answers) AS cell,
           printf('Q%02d', generate_subscripts(answers, 1) - 1) AS question_number
    FROM read_form_exports
)
SELECT league_id, record_no, trim(team, ' ') AS team, trim(pay_type, ' ') AS pay_type,
       trim(if(question_number = 'Q26', string_split(cell, '.')[answer_part], cell), ' ') AS answer,
       question_number, answer_part
FROM (SELECT *, unnest(if(question_number = 'Q26', [1, 2], [1])) AS answer_part FROM cells)
