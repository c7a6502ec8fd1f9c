-- uses: parsed_headers
SELECT league_id, position, question_full, points FROM parsed_headers
