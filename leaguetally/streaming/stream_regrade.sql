-- uses: reshape_responses, merge_key_edits
WITH totals AS (
    SELECT league_id, week, team, pay_type, round(sum(points * CASE
        WHEN included IS NULL OR multiple_answers IS NULL THEN NULL
        WHEN NOT included THEN false
        WHEN NOT multiple_answers THEN answer IS NOT DISTINCT FROM correct_answer
        ELSE contains(regexp_replace(lower(correct_answer), '[[:punct:]]', '', 'g'),
                      regexp_replace(lower(answer), '[[:punct:]]', '', 'g'))
    END::INT), 6) AS score
    FROM reshape_responses
    JOIN (SELECT league_id, week FROM merge_key_edits INTERSECT SELECT league_id, week FROM key_edits) USING (league_id)
    LEFT JOIN merge_key_edits USING (league_id, week, question_number)
    GROUP BY ALL
)
SELECT league_id, week, team, pay_type,
       (rank() OVER (PARTITION BY league_id, week ORDER BY score DESC NULLS LAST))::INT AS rank, score
FROM totals
