-- uses: parsed_headers
SELECT league_id, position, header_text, question_number FROM parsed_headers
