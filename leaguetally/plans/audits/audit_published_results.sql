-- uses: published_in_standard_order
WITH checked AS (
    SELECT *, (rank() OVER (PARTITION BY league_id ORDER BY score DESC NULLS LAST))::INT AS due_rank,
           row_number() OVER (PARTITION BY league_id, team, pay_type ORDER BY record_no) AS appearance
    FROM published_in_standard_order
)
SELECT league_id, record_no, team, 'rank' AS problem, rank AS published, due_rank AS expected
FROM checked WHERE rank IS DISTINCT FROM due_rank
UNION ALL
SELECT league_id, record_no, team, 'movement', movement, previous_rank - rank
FROM checked WHERE movement IS DISTINCT FROM previous_rank - rank
UNION ALL
SELECT league_id, record_no, team, 'repeated_team', NULL, NULL FROM checked WHERE appearance > 1
