WITH s AS (
    SELECT zone_id, demand_m3, timezone('UTC', ts) AS utc,
           timezone('UTC', ts) + CASE WHEN timezone('Europe/Amsterdam', ts) - timezone('UTC', ts) > INTERVAL 90 MINUTE THEN INTERVAL 2 HOUR ELSE INTERVAL 1 HOUR END AS here
    FROM telemetry WHERE demand_m3 IS NOT NULL
), m AS (
    SELECT zone_id, last_day(here) AS month_end, median(demand_m3) FILTER (hour(here) BETWEEN 2 AND 4) AS night_flow, median(demand_m3) AS all_flow
    FROM s GROUP BY 1, 2 HAVING count(*) FILTER (hour(here) BETWEEN 2 AND 4) > 0
), u AS (
    SELECT a.zone_id, a.month_end, median(b.night_flow / nullif(b.all_flow, 0)) AS usual_share
    FROM m a JOIN m b ON a.zone_id = b.zone_id AND b.month_end < a.month_end AND datediff('month', b.month_end, a.month_end) <= 12 GROUP BY 1, 2
)
SELECT m.*, usual_share, night_flow - usual_share * all_flow AS excess FROM m LEFT JOIN u USING (zone_id, month_end)
