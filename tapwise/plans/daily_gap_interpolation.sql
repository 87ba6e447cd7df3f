-- Daily mean demand per zone; days without a valid sample interpolated by day position.
WITH raw AS (SELECT zone_id, CAST(timezone('UTC', ts) AS DATE) AS day, avg(demand_m3) AS raw FROM telemetry GROUP BY 1, 2),
b AS (SELECT zone_id, min(day) AS lo, max(day) AS hi FROM raw GROUP BY 1),
s AS (SELECT zone_id, CAST(g.day AS DATE) AS day, date_diff('day', lo, CAST(g.day AS DATE)) AS pos FROM b,
        generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(day)),
j AS (SELECT s.zone_id, s.day, s.pos, raw.raw FROM s LEFT JOIN raw USING (zone_id, day)),
n AS (SELECT *,
  last_value(raw IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  last_value(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
  first_value(raw IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
  first_value(CASE WHEN raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM j)
SELECT zone_id, day,
  CASE WHEN raw IS NOT NULL THEN raw WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS demand
FROM n
