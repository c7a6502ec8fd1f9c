-- uses: parsed_headers
SELECT league_id, position, question_full, stem FROM parsed_headers
