-- uses: trimmed_headers
SELECT * FROM trimmed_headers WHERE contains(header_text, '[')
