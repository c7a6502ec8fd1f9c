-- uses: newest_detail
SELECT * EXCLUDE (team, pay_type, correct, score) FROM newest_detail
