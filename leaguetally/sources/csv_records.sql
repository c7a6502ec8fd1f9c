-- The records of all exports and results files. The header is record 0.
WITH files AS (
    SELECT 'export' AS kind, league_id, csv_text FROM form_exports
    UNION ALL
    SELECT 'results', league_id, csv_text FROM result_files
), cut AS (
    SELECT kind, league_id, list_filter(
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', ''),
            '((?:"(?:[^"]|"")*"?)?[^,\n]*?(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*?)*)(?:\r?\n|\z)', 1
        ),
        lambda record: record <> ''
    ) AS records
    FROM files
), records AS (
    SELECT kind, league_id, (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record FROM cut
)
SELECT kind, league_id, record_no, list_transform(
    regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda field: nullif(
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
        ''
    )
) AS fields
FROM records
