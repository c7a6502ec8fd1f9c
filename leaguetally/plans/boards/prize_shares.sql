-- uses: newest_standings
WITH rules AS (
    SELECT league_id, if(
        count(DISTINCT submission_id) FILTER (split_type = 'Winner Takes All')
            > count(DISTINCT submission_id) FILTER (split_type = 'Top Three Share'),
        'Winner Takes All', 'Top Three Share'
    ) AS rule
    FROM submissions
    WHERE trim(pay_type, ' ') = 'Paying'
    GROUP BY league_id
), seats AS (
    SELECT league_id, team, rule, (rank() OVER best)::INT AS place, score,
           if(rule = 'Winner Takes All', [1.0], [0.5, 0.3, 0.2])[row_number() OVER best]::DOUBLE AS pay
    FROM newest_standings JOIN rules USING (league_id)
    WHERE pay_type = 'Paying' AND score IS NOT NULL
    WINDOW best AS (PARTITION BY league_id ORDER BY score DESC)
)
SELECT * EXCLUDE (pay), avg(coalesce(pay, 0)) OVER (PARTITION BY league_id, place) AS share
FROM seats
QUALIFY share > 0
