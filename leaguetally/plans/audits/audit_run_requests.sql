WITH dated AS (
    SELECT *, if(week > 1, timezone('America/Los_Angeles', timezone('UTC', requested_at))::DATE, NULL) AS archive_date
    FROM run_requests
), compared AS (
    SELECT r.run_id, r.league_id, r.week, r.archive_date,
           coalesce(max(e.week) FILTER (e.week >= 1), 0) AS highest_before,
           bool_or(e.week = r.week) AS repeats,
           coalesce(bool_or(e.archive_date = r.archive_date), false) AS overwrites_archive
    FROM dated r
    LEFT JOIN dated e ON e.league_id = r.league_id AND (e.requested_at, e.run_id) < (r.requested_at, r.run_id)
    GROUP BY ALL
)
SELECT run_id, league_id, week, highest_before,
       CASE WHEN week IS NULL OR week < 1 THEN 'invalid'
            WHEN repeats THEN 'repeat'
            WHEN week - 1 = highest_before THEN 'next'
            WHEN week > highest_before THEN 'gap'
            ELSE 'backfill'
       END AS verdict,
       archive_date, overwrites_archive
FROM compared
