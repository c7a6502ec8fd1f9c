-- uses: weekly_detail, newest_weeks
WITH sums AS (
    SELECT league_id, n.week, team, pay_type, question_number,
           round(coalesce(sum(d.score) FILTER (d.week = n.week - 1), 0), 6) AS previous_score,
           round(coalesce(sum(d.score) FILTER (d.week = n.week), 0), 6) AS score
    FROM weekly_detail d JOIN newest_weeks n USING (league_id)
    GROUP BY ALL
    HAVING bool_or(d.week = n.week - 1)
)
SELECT *, round(score - previous_score, 6) AS change FROM sums WHERE score <> previous_score
