-- Daily rate sums per region over [start, end) of forward readings.
WITH r AS (SELECT DISTINCT rd.*, p.region FROM readings rd JOIN postcodes p ON rd.postcode = p.postcode
           WHERE rd.consumption IS NOT NULL AND rd.start_date < rd.end_date),
d AS (SELECT region, CAST(g.day AS DATE) AS day, consumption / date_diff('day', start_date, end_date) AS rate FROM r,
        generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date - 1 AS TIMESTAMP), INTERVAL 1 DAY) AS g(day))
SELECT region, day, sum(rate) AS consumption FROM d GROUP BY 1, 2
