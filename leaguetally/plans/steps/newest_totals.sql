-- uses: newest_standings
SELECT * EXCLUDE (rank) FROM newest_standings ORDER BY league_id, rank, team, pay_type
