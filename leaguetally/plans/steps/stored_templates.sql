-- uses: parsed_headers
SELECT league_id, (row_number() OVER (PARTITION BY league_id ORDER BY position))::INT AS record_no,
       question_number, nullif(question_full, '') AS question_full, nullif(question, '') AS question, points
FROM parsed_headers
WHERE hosted
