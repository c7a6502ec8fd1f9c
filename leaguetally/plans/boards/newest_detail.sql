-- uses: weekly_detail, newest_weeks
SELECT * FROM weekly_detail SEMI JOIN newest_weeks USING (league_id, week)
