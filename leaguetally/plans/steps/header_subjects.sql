-- uses: parsed_headers
SELECT league_id, position, question_full, subject FROM parsed_headers
