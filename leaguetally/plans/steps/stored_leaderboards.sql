-- uses: published_figures
SELECT * EXCLUDE (has_movement) REPLACE (nullif(team, '') AS team, nullif(pay_type, '') AS pay_type)
FROM published_figures
