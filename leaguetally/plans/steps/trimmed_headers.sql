-- uses: parsed_headers
SELECT league_id, position, header_text, question_full FROM parsed_headers
