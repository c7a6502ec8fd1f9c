-- uses: parsed_headers
SELECT league_id, position, question_number, question_full, question, points, is_grid
FROM parsed_headers
WHERE NOT hosted
