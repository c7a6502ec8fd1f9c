SELECT submission_id, league_id, player_name, team, pay_type, split_type, COLUMNS('^q(\d\d)$') AS "Q\1"
FROM submissions
