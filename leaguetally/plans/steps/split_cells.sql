-- uses: form_cells
SELECT * REPLACE (if(question_number = 'Q26', trim(string_split(answer, '.')[answer_part], ' '), answer) AS answer)
FROM (SELECT *, unnest(if(question_number = 'Q26', [1, 2], [1])) AS answer_part FROM form_cells)
