-- uses: csv_records
WITH headers AS (
    SELECT true AS hosted, league_id, column_index - 5 AS position, header_text FROM form_headers
    UNION ALL
    SELECT false, league_id, (generate_subscripts(fields, 1) - if(fields[1] = 'Timestamp', 6, 5))::INT, unnest(fields)
    FROM csv_records
    WHERE kind = 'export' AND record_no = 0
), parts AS (
    SELECT *, regexp_replace(header_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS question_full,
           string_split(question_full, '(')[1] AS stem,
           '[' || string_split(question_full, '[')[2] AS subject,
           string_split(string_split(question_full, '(')[2], ' ')[1] AS token
    FROM headers
    WHERE position >= 0
)
SELECT *, printf('Q%02d', position) AS question_number, subject IS NOT NULL AS is_grid,
       regexp_replace(coalesce(stem || ' ' || subject, stem), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS question,
       if(regexp_full_match(token, '[+-]?\d+(\.\d+)?'), try_cast(split_part(token, '.', 1) AS INT), NULL) AS points
FROM parts
