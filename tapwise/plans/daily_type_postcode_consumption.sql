-- Daily rate sums per day, type and postcode over inclusive covering days.
WITH d AS (
  SELECT DISTINCT * FROM readings
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND postcode IS NOT NULL
    AND object_type IN ('HHO', 'HHB', 'GZB', 'KZB', 'KZO') AND (consumption IS NULL OR consumption <> 0)),
dr AS (
  SELECT *, CASE WHEN date_diff('day', start_date, end_date) <> 0
                 THEN consumption / date_diff('day', start_date, end_date) END AS rate FROM d),
days AS (
  SELECT CAST(g.day AS DATE) AS day, object_type, postcode, rate FROM dr,
    generate_series(CAST(least(start_date, end_date) AS TIMESTAMP), CAST(greatest(start_date, end_date) AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)),
daily AS (SELECT day, object_type, postcode, coalesce(sum(rate), 0.0) AS avg_day FROM days GROUP BY 1, 2, 3)
SELECT day, object_type, postcode, avg_day FROM daily
