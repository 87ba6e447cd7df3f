WITH s AS (SELECT DISTINCT zone_id, ts FROM telemetry WHERE demand_m3 IS NOT NULL),
p AS (SELECT zone_id, lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS outage_start, ts AS outage_end FROM s)
SELECT zone_id, outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) // 60000000 AS minutes
FROM p WHERE outage_end - outage_start > INTERVAL 360 MINUTE
