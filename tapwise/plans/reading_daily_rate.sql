-- Per distinct reading with both dates: length in days and consumption per day.
WITH r AS (SELECT DISTINCT * FROM readings WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT consumption_id, object_id,
       CAST(date_diff('day', start_date, end_date) AS INTEGER) AS period_days,
       CASE WHEN date_diff('day', start_date, end_date) <> 0
            THEN consumption / date_diff('day', start_date, end_date) END AS rate
FROM r
