-- uses: weekly_standings, newest_weeks
SELECT * FROM weekly_standings SEMI JOIN newest_weeks USING (league_id, week)
