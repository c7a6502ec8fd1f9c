-- uses: published_figures
SELECT league_id, 1::BIGINT AS line_no, 'Team,Pay Type,' || string_agg(
    concat('Episode ', week, ' Rank,', if(has_movement, 'Movement from Previous Episode,', ''), 'Episode ', week, ' Score'),
    ',' ORDER BY week DESC
) AS line
FROM (SELECT DISTINCT league_id, week, has_movement FROM published_figures)
GROUP BY league_id
UNION ALL
SELECT league_id, record_no + 1, concat(
    if(regexp_matches(team, '^$|[,"\r\n]'), '"' || replace(team, '"', '""') || '"', team), ',',
    if(regexp_matches(pay_type, '^$|[,"\r\n]'), '"' || replace(pay_type, '"', '""') || '"', pay_type), ',',
    string_agg(
        concat(rank, ',', if(has_movement, concat(movement, ','), ''),
               regexp_replace(printf('%.6f', score), '0{1,5}$', '')),
        ',' ORDER BY week DESC
    )
)
FROM published_figures
GROUP BY league_id, record_no, team, pay_type
