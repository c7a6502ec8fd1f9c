-- uses: read_previous_results
SELECT league_id, week, team, pay_type,
       (rank() OVER (PARTITION BY league_id, week ORDER BY score DESC NULLS LAST))::INT AS rank,
       score, record_no, r.rank AS published_rank
FROM read_previous_results r
