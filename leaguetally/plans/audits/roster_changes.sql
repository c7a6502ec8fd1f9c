-- uses: read_form_exports, read_previous_results
WITH entered AS (
    SELECT league_id, trim(team, ' ') AS team, trim(pay_type, ' ') AS pay_type
    FROM read_form_exports SEMI JOIN read_previous_results USING (league_id)
), published AS (
    SELECT league_id, team, pay_type FROM read_previous_results SEMI JOIN read_form_exports USING (league_id)
), lone AS (
    SELECT *, 'new' AS change FROM (FROM entered EXCEPT FROM published)
    UNION ALL
    SELECT *, 'departed' FROM (FROM published EXCEPT FROM entered)
), named AS (
    SELECT *, regexp_replace(lower(team), '[[:punct:] \t\r\n\x{A0}]', '', 'g') AS bare
    FROM lone
    WHERE team IS NOT NULL AND pay_type IS NOT NULL
)
SELECT * EXCLUDE (bare),
       bare <> '' AND count(DISTINCT change) OVER (PARTITION BY league_id, bare) = 2 AS likely_same_team
FROM named
