-- uses: submission_times, newest_detail
WITH kept AS (
    SELECT submission_id, count(*) OVER (PARTITION BY submission_id) AS deliveries
    FROM submissions JOIN submission_times USING (submission_id, league_id)
    WHERE NOT after_close AND trim(team, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY league_id, trim(team, ' ') ORDER BY coalesce(sent_at, received_at) DESC, submission_id DESC
    )
), totals AS (
    SELECT league_id, week, team, pay_type, submission_id, round(sum(score) / max(deliveries), 6) AS score
    FROM newest_detail JOIN kept USING (submission_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (score), (rank() OVER (PARTITION BY league_id ORDER BY score DESC NULLS LAST))::INT AS rank, score
FROM totals
