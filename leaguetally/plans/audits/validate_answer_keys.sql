-- uses: question_catalog
WITH lines AS (
    SELECT k.*, c.question_number IS NULL AS stray, c.points AS form_points,
           count(k.question_number) OVER (PARTITION BY k.league_id, k.week, k.question_number) AS copies
    FROM answer_keys k LEFT JOIN question_catalog c USING (league_id, question_number)
), problems AS (
    SELECT league_id, week, question_number, unnest([
        if(stray, 'unknown', NULL),
        if(copies > 1, 'repeated', NULL),
        if(included IS NULL OR multiple_answers IS NULL, 'null_flag', NULL),
        if(included AND correct_answer IS NULL, 'no_answer', NULL),
        if(included AND points IS NULL, 'no_points', NULL),
        if(points <> form_points, 'points_differ', NULL)
    ]) AS problem
    FROM lines
)
SELECT *, count(*) AS key_rows FROM problems WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT league_id, week, question_number, 'missing', 0
FROM (SELECT DISTINCT league_id, week FROM answer_keys)
JOIN question_catalog USING (league_id)
ANTI JOIN answer_keys USING (league_id, week, question_number)
