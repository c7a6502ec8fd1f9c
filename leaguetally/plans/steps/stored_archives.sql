-- uses: archive_previous_results
SELECT league_id, archive_path AS file_name, 0::BIGINT AS start, csv_text
FROM archive_previous_results JOIN result_files USING (league_id)
