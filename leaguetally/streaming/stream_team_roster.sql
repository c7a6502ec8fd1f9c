SELECT league_id, trim(s.team, ' ') AS team, submission_id, player_name, trim(pay_type, ' ') AS pay_type,
       min(received_at) OVER whole AS first_received_at, max(received_at) OVER whole AS last_received_at,
       count(DISTINCT submission_id) OVER whole AS entries
FROM submissions s
WHERE trim(s.team, ' ') <> ''
WINDOW whole AS (PARTITION BY league_id, trim(s.team, ' '))
QUALIFY row_number() OVER (whole ORDER BY received_at DESC, submission_id DESC) = 1
