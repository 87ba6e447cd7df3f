-- Five expanding-window folds over the ordered (region, year) rows of the base scenario, 2011-2018.
WITH cons AS (SELECT scenario, region, year, coalesce(sum(population), 0.0) AS population, coalesce(sum(total_households), 0.0) AS total_households, coalesce(sum(single_person_households), 0.0) AS single_person_households, coalesce(sum(households_wo_children), 0.0) AS households_wo_children, coalesce(sum(unemployment_ww), 0.0) AS unemployment_ww, coalesce(sum(number_of_jobs), 0.0) AS number_of_jobs, coalesce(sum(rental_reviews), 0.0) AS rental_reviews, coalesce(sum(overnight_stays_hotels), 0.0) AS overnight_stays_hotels, coalesce(sum(places_to_eat), 0.0) AS places_to_eat, coalesce(sum(high_income), 0.0) AS high_income, coalesce(sum(natural_gas_m3), 0.0) AS natural_gas_m3, coalesce(sum(electricity_kwh), 0.0) AS electricity_kwh, coalesce(sum(built_1965_to_1975), 0.0) AS built_1965_to_1975 FROM region_features GROUP BY 1, 2, 3),
rows AS (SELECT DISTINCT region, year FROM cons WHERE scenario = 0 AND year BETWEEN 2011 AND 2018),
ranked AS (SELECT region, year, row_number() OVER (ORDER BY year, region) - 1 AS pos, count(*) OVER () AS n FROM rows),
folds AS (SELECT CAST(f.k AS INTEGER) AS fold FROM generate_series(1, 5) AS f(k))
SELECT fold, region, year,
  CASE WHEN pos >= n - (6 - fold) * (n // 6) THEN 'test' ELSE 'train' END AS role
FROM ranked, folds WHERE pos <= n - (5 - fold) * (n // 6) - 1
