-- uses: newest_detail
SELECT * EXCLUDE (team, pay_type, points, score) FROM newest_detail
