SELECT league_id, date_trunc('hour', received_at) AS hour_start, count(DISTINCT submission_id) AS entries,
       count(DISTINCT submission_id) FILTER (trim(pay_type, ' ') = 'Paying') AS paying_entries,
       count(DISTINCT submission_id) FILTER (received_at > closes_at) AS entries_after_close
FROM submissions LEFT JOIN leagues USING (league_id)
GROUP BY ALL
