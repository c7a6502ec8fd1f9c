-- uses: reshape_responses
SELECT league_id, question_number, count(*) AS answers,
       count(*) FILTER (answer IS NULL) AS null_answers,
       count(*) FILTER (answer = '') AS empty_answers,
       count(DISTINCT answer) AS distinct_answers,
       coalesce(sum(length(answer)), 0)::BIGINT AS answer_chars,
       count(DISTINCT (team, pay_type)) AS teams
FROM reshape_responses
GROUP BY ALL
