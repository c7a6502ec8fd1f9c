-- uses: csv_records
WITH fitted AS (
    SELECT r.league_id, r.record_no, len(r.fields) AS found, len(h.fields) AS width,
           list_resize(r.fields, len(h.fields)) AS cells,
           (h.fields[1] IS NOT DISTINCT FROM 'Timestamp')::INT AS timed
    FROM csv_records r JOIN csv_records h USING (kind, league_id)
    WHERE kind = 'export' AND h.record_no = 0 AND r.record_no > 0
)
SELECT league_id, record_no, if(timed = 1, cells[1], NULL) AS form_time,
       cells[timed + 1] AS player_name, cells[timed + 2] AS team,
       cells[timed + 3] AS pay_type, cells[timed + 4] AS split_type,
       cells[timed + 5:] AS answers, found::INT AS field_count, found <> width AS malformed
FROM fitted
