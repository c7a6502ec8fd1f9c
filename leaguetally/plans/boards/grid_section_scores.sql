-- uses: newest_detail, question_catalog
WITH totals AS (
    SELECT league_id, trim(split_part(question, '[', 1), ' ') AS section, team, pay_type,
           count(*) FILTER (correct) AS correct_answers, round(sum(score), 6) AS score
    FROM newest_detail JOIN question_catalog USING (league_id, question_number)
    WHERE contains(question, '[')
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY league_id, section ORDER BY score DESC NULLS LAST))::INT AS rank FROM totals
