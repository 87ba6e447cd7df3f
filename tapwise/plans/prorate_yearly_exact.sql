-- Exact shares of [start, end) per calendar year; a zero-length reading books all on its year.
WITH r AS (SELECT DISTINCT * FROM readings
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND consumption IS NOT NULL AND end_date >= start_date),
y AS (
  SELECT r.*, CAST(g.y AS INTEGER) AS year FROM r,
    generate_series(CAST(year(start_date) AS BIGINT),
                    CAST(CASE WHEN end_date > start_date THEN year(end_date - 1) ELSE year(start_date) END AS BIGINT)) AS g(y))
SELECT consumption_id, object_id, year,
  CAST(CASE WHEN end_date = start_date THEN 0
       ELSE date_diff('day', greatest(start_date, make_date(year, 1, 1)), least(end_date, make_date(year + 1, 1, 1))) END AS INTEGER) AS days,
  CASE WHEN end_date = start_date THEN consumption
       ELSE consumption * date_diff('day', greatest(start_date, make_date(year, 1, 1)), least(end_date, make_date(year + 1, 1, 1)))
            / date_diff('day', start_date, end_date) END AS quantity
FROM y WHERE year >= 2010
