-- Yearly pieces: cut at the start and every 1 January up to the end; non-final pieces end on
-- the next 31 December after their start; keep pieces within one year, from 2010.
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
  FROM starts s JOIN rr USING (consumption_id))
SELECT consumption_id, object_id, piece_start, piece_end, CAST(year(piece_start) AS INTEGER) AS year,
       CAST(date_diff('day', piece_start, piece_end) AS INTEGER) AS days, rate,
       coalesce(date_diff('day', piece_start, piece_end) * rate, 0.0) AS quantity
FROM pieces
WHERE year(piece_start) >= 2010 AND year(piece_start) = year(piece_end)
