-- uses: newest_detail
SELECT *, trim(regexp_replace(lower(answer), '[[:punct:]]', '', 'g'), ' ') AS answer_text,
       list_transform(
           if(multiple_answers, string_split(correct_answer, ','), [correct_answer]),
           lambda item: trim(regexp_replace(lower(item), '[[:punct:]]', '', 'g'), ' ')
       ) AS items
FROM newest_detail
WHERE included AND answer IS NOT NULL AND correct_answer IS NOT NULL
