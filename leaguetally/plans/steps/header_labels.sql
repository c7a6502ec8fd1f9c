-- uses: parsed_headers
SELECT league_id, position, question_full, question FROM parsed_headers
