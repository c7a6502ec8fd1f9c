SELECT submission_id, league_id, q26 AS answer,
       trim(string_split(q26, '.')[1], ' ') AS piece_1,
       trim(string_split(q26, '.')[2], ' ') AS piece_2,
       trim(string_split(q26, '.')[3], ' ') AS piece_3
FROM submissions
