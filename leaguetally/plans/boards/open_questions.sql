-- uses: question_catalog
SELECT league_id, week, question_number, points AS worth
FROM (SELECT DISTINCT league_id, week FROM answer_keys)
JOIN question_catalog USING (league_id)
ANTI JOIN (SELECT * FROM answer_keys WHERE included) USING (league_id, week, question_number)
WHERE points > 0
