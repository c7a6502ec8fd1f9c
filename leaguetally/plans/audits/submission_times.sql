WITH stamps AS (
    SELECT DISTINCT submission_id, league_id, received_at, if(
        regexp_full_match(form_time, '\d{4}/\d\d/\d\d (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M [A-Z]{3}')
            AND form_time NOT LIKE '0000%',
        try_strptime(form_time[:-5], '%Y/%m/%d %I:%M:%S %p')
            + to_hours(MAP {'UTC': 0, 'EST': 5, 'EDT': 4, 'MST': 7, 'MDT': 6, 'PST': 8, 'PDT': 7}[form_time[-3:]]),
        NULL
    ) AS sent_at
    FROM submissions
)
SELECT submission_id, league_id, sent_at,
       floor((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::BIGINT AS delay_seconds,
       coalesce(coalesce(sent_at, received_at) > closes_at, false) AS after_close
FROM stamps LEFT JOIN leagues USING (league_id)
