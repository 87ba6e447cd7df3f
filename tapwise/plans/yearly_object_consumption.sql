-- Object-year totals of kept yearly pieces, with each object's first non-null attributes
-- among its kept readings ordered by start, end and id.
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
         rr.object_id, rr.rate
  FROM starts s JOIN rr USING (consumption_id)),
totals AS (
  SELECT object_id, CAST(year(piece_start) AS INTEGER) AS year,
         coalesce(sum(rate), 0.0) AS consumption_per_day,
         CAST(sum(date_diff('day', piece_start, piece_end)) AS BIGINT) AS days,
         coalesce(sum(coalesce(date_diff('day', piece_start, piece_end) * rate, 0.0)), 0.0) AS consumption
  FROM pieces WHERE year(piece_start) >= 2010 AND year(piece_start) = year(piece_end)
  GROUP BY 1, 2),
attrs AS (
  SELECT DISTINCT object_id,
    first_value(estimated IGNORE NULLS) OVER w AS estimated,
    first_value(postcode IGNORE NULLS) OVER w AS postcode,
    first_value(city IGNORE NULLS) OVER w AS city,
    first_value(object_type IGNORE NULLS) OVER w AS object_type,
    first_value(region IGNORE NULLS) OVER w AS region
  FROM rr
  WINDOW w AS (PARTITION BY object_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, consumption_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT t.object_id, t.year, t.consumption_per_day, t.days, t.consumption,
       a.estimated, a.postcode, a.city, a.object_type, a.region
FROM totals t LEFT JOIN attrs a USING (object_id)
