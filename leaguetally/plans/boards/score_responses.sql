-- uses: newest_detail
SELECT * EXCLUDE (included, multiple_answers, correct_answer) FROM newest_detail
