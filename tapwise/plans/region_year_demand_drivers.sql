-- Every region of the postcode lookup and year 2010-2019 with household and business demand,
-- review counts, hotel beds and population.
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
totals AS (SELECT borough AS region, left(object_cluster, 2) AS obj_class, year, sum(consumption) AS consumption
           FROM clusters GROUP BY 1, 2, 3),
rev AS (SELECT n.region, CAST(year(r.review_date) AS INTEGER) AS year, count(*) AS reviews
        FROM reviews r JOIN listings l ON r.listing_id = l.listing_id
        JOIN neighbourhood_regions n ON l.neighbourhood = n.neighbourhood
        WHERE r.review_date >= DATE '2010-01-01' AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
        GROUP BY 1, 2),
beds AS (SELECT hr.region, CAST(coalesce(sum(h.beds), 0) AS BIGINT) AS beds
         FROM hotels h FULL OUTER JOIN hotel_regions hr ON h.district_code = hr.district_code
         WHERE hr.region IS NOT NULL GROUP BY 1),
grid AS (SELECT p.region, CAST(y.y AS INTEGER) AS year FROM (SELECT DISTINCT region FROM postcodes) p, generate_series(2010, 2019) AS y(y))
SELECT g.region, g.year,
  coalesce((SELECT sum(consumption) FROM totals t WHERE t.region = g.region AND t.year = g.year AND t.obj_class = 'HB'), 0.0) AS hb,
  coalesce((SELECT sum(consumption) FROM totals t WHERE t.region = g.region AND t.year = g.year AND t.obj_class = 'ZB'), 0.0) AS zb,
  CAST(coalesce(rev.reviews, 0) AS BIGINT) AS reviews,
  coalesce(beds.beds, 0) AS beds,
  c.population
FROM grid g
LEFT JOIN rev ON rev.region = g.region AND rev.year = g.year
LEFT JOIN beds ON beds.region = g.region
LEFT JOIN cons c ON c.scenario = 0 AND c.region = g.region AND c.year = g.year
