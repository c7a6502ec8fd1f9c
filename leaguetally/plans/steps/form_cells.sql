SELECT submission_id, league_id, team, pay_type, answer, upper(name) AS question_number
FROM submissions UNPIVOT INCLUDE NULLS (answer FOR name IN (COLUMNS('^q\d\d$')))
