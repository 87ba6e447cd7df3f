-- Each (region, year) of the standardised panel for 2011-2018 and both classes, with its metered target.
WITH cons AS (SELECT scenario, region, year, coalesce(sum(population), 0.0) AS population, coalesce(sum(total_households), 0.0) AS total_households, coalesce(sum(single_person_households), 0.0) AS single_person_households, coalesce(sum(households_wo_children), 0.0) AS households_wo_children, coalesce(sum(unemployment_ww), 0.0) AS unemployment_ww, coalesce(sum(number_of_jobs), 0.0) AS number_of_jobs, coalesce(sum(rental_reviews), 0.0) AS rental_reviews, coalesce(sum(overnight_stays_hotels), 0.0) AS overnight_stays_hotels, coalesce(sum(places_to_eat), 0.0) AS places_to_eat, coalesce(sum(high_income), 0.0) AS high_income, coalesce(sum(natural_gas_m3), 0.0) AS natural_gas_m3, coalesce(sum(electricity_kwh), 0.0) AS electricity_kwh, coalesce(sum(built_1965_to_1975), 0.0) AS built_1965_to_1975 FROM region_features GROUP BY 1, 2, 3),
panel AS (
  SELECT region, year, population * CASE WHEN year = 2020 THEN 1.02 ELSE 1.0 END AS population, total_households, single_person_households, households_wo_children, unemployment_ww, number_of_jobs, rental_reviews, overnight_stays_hotels, places_to_eat * CASE WHEN year = 2020 THEN 1.3 ELSE 1.0 END AS places_to_eat, high_income, natural_gas_m3, electricity_kwh, built_1965_to_1975
  FROM cons WHERE scenario = 0 AND year BETWEEN 2011 AND 2026),
long AS (SELECT region, year, 'population' AS feature, population AS value FROM panel UNION ALL
  SELECT region, year, 'total_households' AS feature, total_households AS value FROM panel UNION ALL
  SELECT region, year, 'single_person_households' AS feature, single_person_households AS value FROM panel UNION ALL
  SELECT region, year, 'households_wo_children' AS feature, households_wo_children AS value FROM panel UNION ALL
  SELECT region, year, 'unemployment_ww' AS feature, unemployment_ww AS value FROM panel UNION ALL
  SELECT region, year, 'number_of_jobs' AS feature, number_of_jobs AS value FROM panel UNION ALL
  SELECT region, year, 'rental_reviews' AS feature, rental_reviews AS value FROM panel UNION ALL
  SELECT region, year, 'overnight_stays_hotels' AS feature, overnight_stays_hotels AS value FROM panel UNION ALL
  SELECT region, year, 'places_to_eat' AS feature, places_to_eat AS value FROM panel UNION ALL
  SELECT region, year, 'high_income' AS feature, high_income AS value FROM panel UNION ALL
  SELECT region, year, 'natural_gas_m3' AS feature, natural_gas_m3 AS value FROM panel UNION ALL
  SELECT region, year, 'electricity_kwh' AS feature, electricity_kwh AS value FROM panel UNION ALL
  SELECT region, year, 'built_1965_to_1975' AS feature, built_1965_to_1975 AS value FROM panel),
scaler AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS std FROM long WHERE year BETWEEN 2011 AND 2017 GROUP BY 1),
z AS (SELECT l.region, l.year, l.feature, CASE WHEN s.std <> 0 THEN (l.value - s.mean) / s.std END AS z
      FROM long l JOIN scaler s USING (feature)),
d AS (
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
  GROUP BY 1, 2, 3),
totals AS (SELECT borough AS region, left(object_cluster, 2) AS obj_class, year, sum(consumption) AS consumption
FROM clusters WHERE borough NOT IN ('Undetermined') GROUP BY 1, 2, 3),
rows AS (SELECT DISTINCT region, year FROM z WHERE year BETWEEN 2011 AND 2018)
SELECT r.region, r.year, c.obj_class, t.consumption AS target
FROM rows r CROSS JOIN (VALUES ('HB'), ('ZB')) AS c(obj_class)
LEFT JOIN totals t ON t.region = r.region AND t.year = r.year AND t.obj_class = c.obj_class
