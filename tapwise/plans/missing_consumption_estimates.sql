-- Days that no reading covers between an object's first and last covered day, found by comparing each reading with all earlier ones.
WITH r AS (SELECT DISTINCT consumption_id, object_id, start_date, end_date, consumption FROM readings WHERE start_date < end_date),
seen AS (SELECT *, max(end_date) OVER (PARTITION BY object_id ORDER BY start_date, consumption_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM r),
rate AS (SELECT object_id, sum(consumption) / sum(end_date - start_date) AS rate FROM r WHERE consumption IS NOT NULL GROUP BY 1)
SELECT object_id, covered AS gap_start, CAST(start_date - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(start_date - covered AS INTEGER) AS days,
       (start_date - covered) * rate AS estimate
FROM seen LEFT JOIN rate USING (object_id) WHERE start_date > covered
