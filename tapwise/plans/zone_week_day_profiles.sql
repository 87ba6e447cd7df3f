-- Daily demand summed by ISO week and by day of the year, per calendar year, beside the mean over the years.
WITH k AS (SELECT * FROM telemetry WHERE ts >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2020-08-31 00:00:00+00'),
daily AS (SELECT zone_id, CAST(timezone('UTC', ts) AS DATE) AS day, sum(coalesce(demand_m3, 0.0)) / 60.0 AS demand FROM k GROUP BY 1, 2),
b AS (SELECT zone_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
s AS (SELECT zone_id, CAST(g.day AS DATE) AS day FROM b,
        generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)),
every AS (SELECT s.zone_id, s.day, coalesce(daily.demand, 0.0) AS demand FROM s LEFT JOIN daily USING (zone_id, day)),
sums AS (
    SELECT zone_id, 'week' AS period, CAST(week(day) AS INTEGER) AS number, CAST(year(day) AS INTEGER) AS year, sum(demand) AS demand FROM every GROUP BY ALL
    UNION ALL
    SELECT zone_id, 'day', CAST(dayofyear(day) AS INTEGER), CAST(year(day) AS INTEGER), sum(demand) FROM every GROUP BY ALL
)
SELECT *, avg(demand) OVER (PARTITION BY zone_id, period, number) AS mean_demand FROM sums
