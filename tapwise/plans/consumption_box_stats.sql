-- Quartiles, 1.5 IQR whiskers and outliers of object-year consumption per region.
WITH r AS (
  SELECT DISTINCT rd.*, p.region FROM readings rd JOIN postcodes p ON rd.postcode = p.postcode
  WHERE rd.start_date IS NOT NULL AND rd.end_date IS NOT NULL),
rr AS (
  SELECT *, CASE WHEN date_diff('day', start_date, end_date) <> 0
                 THEN consumption / date_diff('day', start_date, end_date) END AS rate FROM r),
starts AS (
  SELECT consumption_id, start_date AS piece_start FROM rr
  UNION ALL
  SELECT consumption_id, make_date(CAST(g.y AS INTEGER), 1, 1)
  FROM rr, generate_series(CAST(year(rr.start_date) + 1 AS BIGINT), CAST(year(rr.end_date) AS BIGINT)) AS g(y)),
pieces AS (
  SELECT s.consumption_id, s.piece_start,
         CASE WHEN s.piece_start = max(s.piece_start) OVER (PARTITION BY s.consumption_id) THEN rr.end_date
              ELSE make_date(year(s.piece_start + 1), 12, 31) END AS piece_end,
         rr.object_id, rr.object_type, rr.region, rr.rate
  FROM starts s JOIN rr USING (consumption_id)),
kept AS (
  SELECT *, CAST(year(piece_start) AS INTEGER) AS year, date_diff('day', piece_start, piece_end) AS days,
         coalesce(date_diff('day', piece_start, piece_end) * rate, 0.0) AS quantity
  FROM pieces WHERE year(piece_start) >= 2010 AND year(piece_start) = year(piece_end)),
totals AS (
  SELECT object_id, year, coalesce(sum(rate), 0.0) AS consumption_per_day, CAST(sum(days) AS BIGINT) AS days,
         coalesce(sum(quantity), 0.0) AS consumption
  FROM kept GROUP BY 1, 2),
attrs AS (
  SELECT DISTINCT object_id,
    first_value(object_type IGNORE NULLS) OVER w AS object_type,
    first_value(region IGNORE NULLS) OVER w AS region
  FROM rr
  WINDOW w AS (PARTITION BY object_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, consumption_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
yearly AS (SELECT t.*, a.object_type, a.region FROM totals t LEFT JOIN attrs a USING (object_id)),
q AS (SELECT region, quantile_cont(consumption, 0.25) AS q1, quantile_cont(consumption, 0.5) AS median,
             quantile_cont(consumption, 0.75) AS q3 FROM yearly GROUP BY 1)
SELECT q.region, q1, median, q3,
  min(consumption) FILTER (WHERE consumption >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(consumption) FILTER (WHERE consumption <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE consumption < q1 - 1.5 * (q3 - q1) OR consumption > q3 + 1.5 * (q3 - q1)) AS outliers
FROM yearly y JOIN q USING (region) GROUP BY q.region, q1, median, q3
