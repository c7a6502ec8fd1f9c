SELECT league_id, max(week) AS week FROM answer_keys GROUP BY league_id
