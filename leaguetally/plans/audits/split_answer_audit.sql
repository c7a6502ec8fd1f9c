WITH cut AS (
    SELECT submission_id, league_id,
           list_transform(string_split(q26, '.'), lambda piece: trim(piece, ' ')) AS pieces
    FROM (SELECT DISTINCT submission_id, league_id, q26 FROM submissions WHERE q26 IS NOT NULL)
), described AS (
    SELECT *, list_transform(pieces, lambda piece: regexp_replace(lower(piece), '[[:punct:]]', '', 'g')) AS bare,
           list_filter(pieces[3:], lambda piece: regexp_matches(piece, '[^[:punct:]]')) AS lost
    FROM cut
)
SELECT submission_id, league_id,
       CASE WHEN bare[1] = '' OR bare[2] = '' THEN 'free_match'
            WHEN len(lost) > 0 THEN 'dropped'
            WHEN bare[1] = bare[2] THEN 'same_twice'
            WHEN len(pieces) = 1 THEN 'single'
       END AS problem,
       len(list_filter(bare, lambda piece: piece <> ''))::INT AS statements,
       nullif(array_to_string(lost, '. '), '') AS dropped_text
FROM described
WHERE problem IS NOT NULL
