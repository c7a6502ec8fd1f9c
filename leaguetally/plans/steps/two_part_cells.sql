-- uses: form_cells
SELECT * FROM form_cells WHERE question_number = 'Q26'
