-- uses: season_run
SELECT league_id, team AS "Team", pay_type AS "Pay Type", last_week, movement AS "Movement from Previous Episode",
       rank_6 AS "Episode 6 Rank", score_6 AS "Episode 6 Score",
       rank_5 AS "Episode 5 Rank", score_5 AS "Episode 5 Score",
       rank_4 AS "Episode 4 Rank", score_4 AS "Episode 4 Score",
       rank_3 AS "Episode 3 Rank", score_3 AS "Episode 3 Score",
       rank_2 AS "Episode 2 Rank", score_2 AS "Episode 2 Score",
       rank_1 AS "Episode 1 Rank", score_1 AS "Episode 1 Score"
FROM season_run
