-- Monthly pieces: cut at the start and every first of a month up to the end; non-final pieces
-- end on the last day of a month after their start; keep pieces within one month, from 2010.
WITH r AS (
  SELECT DISTINCT rd.* FROM readings rd JOIN postcodes p ON rd.postcode = p.postcode
  WHERE rd.start_date IS NOT NULL AND rd.end_date IS NOT NULL),
rr AS (
  SELECT *, CASE WHEN date_diff('day', start_date, end_date) <> 0
                 THEN consumption / date_diff('day', start_date, end_date) END AS rate FROM r),
starts AS (
  SELECT consumption_id, start_date AS piece_start FROM rr
  UNION ALL
  SELECT consumption_id, CAST(g.m AS DATE)
  FROM rr, generate_series(CAST(date_trunc('month', rr.start_date) + INTERVAL 1 MONTH AS TIMESTAMP),
                           CAST(rr.end_date AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
pieces AS (
  SELECT s.consumption_id, s.piece_start,
         CASE WHEN s.piece_start = max(s.piece_start) OVER (PARTITION BY s.consumption_id) THEN rr.end_date
              ELSE last_day(s.piece_start + 1) END AS piece_end,
         rr.object_id, rr.rate
  FROM starts s JOIN rr USING (consumption_id))
SELECT consumption_id, object_id, piece_start, piece_end, CAST(date_trunc('month', piece_start) AS DATE) AS month,
       CAST(date_diff('day', piece_start, piece_end) AS INTEGER) AS days,
       coalesce(date_diff('day', piece_start, piece_end) * rate, 0.0) AS quantity
FROM pieces
WHERE year(piece_start) >= 2010 AND year(piece_start) = year(piece_end) AND month(piece_start) = month(piece_end)
