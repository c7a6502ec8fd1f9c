-- uses: weekly_standings, read_previous_results
SELECT * FROM weekly_standings
UNION ALL
SELECT league_id, week, team, pay_type, rank, score FROM read_previous_results
