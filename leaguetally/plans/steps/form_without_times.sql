SELECT * EXCLUDE (received_at, form_time) FROM submissions
