-- uses: parsed_headers
SELECT league_id, position, header_text FROM parsed_headers
