-- uses: form_named_by_position
SELECT * EXCLUDE (player_name, split_type) FROM form_named_by_position
