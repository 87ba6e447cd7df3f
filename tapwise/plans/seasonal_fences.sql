-- Seasonal fences per zone and day of year from the daily demand, smoothed over 3 present days.
WITH k AS (SELECT * FROM telemetry WHERE ts >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2020-08-31 00:00:00+00'),
d AS (SELECT zone_id, CAST(timezone('UTC', ts) AS DATE) AS day, sum(coalesce(demand_m3, 0.0)) / 60.0 AS demand FROM k GROUP BY 1, 2),
b AS (SELECT zone_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
s AS (SELECT zone_id, CAST(g.day AS DATE) AS day FROM b,
        generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)),
daily AS (SELECT s.zone_id, s.day, coalesce(d.demand, 0.0) AS demand, CAST(dayofyear(s.day) AS INTEGER) AS day_of_year
FROM s LEFT JOIN d USING (zone_id, day)),
q AS (SELECT zone_id, day_of_year, quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.75) AS q3
      FROM daily GROUP BY 1, 2)
SELECT zone_id, day_of_year, q1, q3,
  avg(q1 - 1.5 * (q3 - q1)) OVER w AS lower,
  avg(q3 + 1.5 * (q3 - q1)) OVER w AS upper
FROM q WINDOW w AS (PARTITION BY zone_id ORDER BY day_of_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
