-- uses: reshape_responses
WITH counted AS (
    SELECT league_id, question_number, nullif(if(
        question_number IN ('Q25', 'Q26'), trim(regexp_replace(lower(answer), '[[:punct:]]', '', 'g'), ' '), answer
    ), '') AS pick, count(*) AS picks
    FROM reshape_responses
    GROUP BY ALL
)
SELECT *, picks / sum(picks) OVER (PARTITION BY league_id, question_number) AS share,
       if(pick IS NULL, NULL, rank() OVER (PARTITION BY league_id, question_number, pick IS NULL ORDER BY picks DESC))::INT
           AS popularity
FROM counted
