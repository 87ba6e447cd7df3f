-- Cluster totals per region, class and year, without the undetermined region.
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
daily AS (SELECT day, object_type, postcode, coalesce(sum(rate), 0.0) AS avg_day FROM days GROUP BY 1, 2, 3),
clusters AS (
  SELECT p.borough, right(daily.object_type, 2) || '_' || p.segment AS object_cluster, CAST(year(day) AS INTEGER) AS year,
         sum(coalesce(avg_day, 0.0)) AS consumption
  FROM daily LEFT JOIN postcodes p ON daily.postcode = p.postcode
  WHERE day >= DATE '2010-01-01' AND p.segment IS NOT NULL AND p.borough IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT borough AS region, left(object_cluster, 2) AS obj_class, year, sum(consumption) AS consumption
FROM clusters WHERE borough NOT IN ('Undetermined') GROUP BY 1, 2, 3
