-- uses: read_form_exports, published_in_standard_order
SELECT league_id, team, pay_type, week, rank, score
FROM (SELECT DISTINCT league_id, trim(team, ' ') AS team, trim(pay_type, ' ') AS pay_type FROM read_form_exports)
LEFT JOIN published_in_standard_order USING (league_id, team, pay_type)
