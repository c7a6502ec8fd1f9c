-- uses: form_cells
WITH cells AS (
    SELECT DISTINCT submission_id, league_id, question_number AS q, coalesce(trim(answer, ' '), '') AS answer
    FROM form_cells
), findings AS (
    SELECT submission_id, league_id, CASE
        WHEN answer = '' THEN 'blank_answer'
        WHEN q <= 'Q22' AND answer NOT IN ('Lives', 'Dies') THEN 'bad_choice'
        WHEN (q LIKE 'Q3_' OR q IN ('Q44', 'Q45')) AND answer NOT IN ('Yes', 'No') THEN 'bad_choice'
        WHEN q = 'Q48' AND NOT regexp_full_match(answer, '\d{1,9}') THEN 'bad_number'
    END AS problem
    FROM cells
    UNION ALL
    SELECT submission_id, league_id, 'redelivered' FROM submissions
    QUALIFY count(*) OVER (PARTITION BY submission_id) > 1
    UNION ALL
    SELECT DISTINCT submission_id, league_id, 'blank_team' FROM submissions WHERE coalesce(trim(team, ' '), '') = ''
    UNION ALL
    SELECT DISTINCT submission_id, league_id, 'bad_pay_type' FROM submissions
    WHERE coalesce(trim(pay_type, ' '), '') NOT IN ('Paying', 'Free')
)
SELECT *, count(*) AS occurrences FROM findings WHERE problem IS NOT NULL GROUP BY ALL
