-- Household cluster totals per inhabitant.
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
  GROUP BY 1, 2, 3),
cons AS (SELECT scenario, region, year, coalesce(sum(population), 0.0) AS population, coalesce(sum(total_households), 0.0) AS total_households, coalesce(sum(single_person_households), 0.0) AS single_person_households, coalesce(sum(households_wo_children), 0.0) AS households_wo_children, coalesce(sum(unemployment_ww), 0.0) AS unemployment_ww, coalesce(sum(number_of_jobs), 0.0) AS number_of_jobs, coalesce(sum(rental_reviews), 0.0) AS rental_reviews, coalesce(sum(overnight_stays_hotels), 0.0) AS overnight_stays_hotels, coalesce(sum(places_to_eat), 0.0) AS places_to_eat, coalesce(sum(high_income), 0.0) AS high_income, coalesce(sum(natural_gas_m3), 0.0) AS natural_gas_m3, coalesce(sum(electricity_kwh), 0.0) AS electricity_kwh, coalesce(sum(built_1965_to_1975), 0.0) AS built_1965_to_1975 FROM region_features GROUP BY 1, 2, 3),
hb AS (SELECT borough AS region, year, sum(consumption) AS consumption FROM clusters
       WHERE left(object_cluster, 2) = 'HB' AND borough NOT IN ('Undetermined') GROUP BY 1, 2)
SELECT hb.region, hb.year, hb.consumption, c.population,
       CASE WHEN c.population <> 0 THEN hb.consumption / c.population END AS per_capita
FROM hb LEFT JOIN cons c ON c.scenario = 0 AND c.region = hb.region AND c.year = hb.year
