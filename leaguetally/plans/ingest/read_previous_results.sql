-- uses: csv_records
WITH labels AS (
    SELECT league_id, fields[3:] AS labels FROM csv_records WHERE kind = 'results' AND record_no = 0
), weeks AS (
    SELECT DISTINCT league_id, labels, split_part(label, ' ', 2)::INT AS week
    FROM (SELECT *, unnest(labels) AS label FROM labels)
    WHERE regexp_full_match(label, 'Episode (0|[1-9]\d{0,8}) (Rank|Score)')
), cells AS (
    SELECT league_id, record_no, trim(fields[1], ' ') AS team, trim(fields[2], ' ') AS pay_type, week,
           trim(fields[2 + list_position(labels, 'Episode ' || week || ' Rank')], ' ') AS rank,
           trim(fields[2 + list_position(labels, 'Episode ' || week || ' Score')], ' ') AS score,
           trim(fields[2 + list_position(labels, 'Movement from Previous Episode')], ' ') AS movement,
           week = max(week) OVER (PARTITION BY league_id) AS newest
    FROM csv_records JOIN weeks USING (league_id)
    WHERE kind = 'results' AND record_no > 0
)
SELECT league_id, record_no, team, pay_type, week,
       if(regexp_full_match(rank, '-?\d+(\.0+)?'), try_cast(rank AS INT), NULL) AS rank,
       if(regexp_full_match(score, '-?\d+(\.\d+)?'), try_cast(score AS DOUBLE), NULL) AS score,
       if(newest AND regexp_full_match(movement, '-?\d+(\.0+)?'), try_cast(movement AS INT), NULL) AS movement
FROM cells
