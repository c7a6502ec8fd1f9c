-- uses: csv_records
WITH last_requests AS (
    SELECT league_id, run_id, timezone('America/Los_Angeles', timezone('UTC', requested_at))::DATE AS archive_date
    FROM run_requests
    WHERE week > 1
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY requested_at DESC, run_id DESC) = 1
), sizes AS (
    SELECT league_id, max(record_no) AS records FROM csv_records WHERE kind = 'results' GROUP BY league_id
)
SELECT league_id, run_id, archive_date,
       'archive/' || split_part(file_name, '.', 1) || '_' || archive_date || '.csv' AS archive_path,
       coalesce(records, 0)::BIGINT AS records
FROM result_files JOIN last_requests USING (league_id) LEFT JOIN sizes USING (league_id)
