-- uses: parsed_headers
SELECT league_id, question_number, question_full, question, points FROM parsed_headers WHERE hosted
