-- Nulls and share present per column of the export.
WITH t AS (SELECT count(*) AS n,
  count(consumption_id) AS c1, count(object_id) AS c2, count(start_date) AS c3, count(end_date) AS c4,
  count(estimated) AS c5, count(consumption) AS c6, count(postcode) AS c7, count(city) AS c8, count(object_type) AS c9
  FROM readings),
u AS (
  SELECT 'consumption_id' AS column_name, n, c1 AS present FROM t UNION ALL
  SELECT 'object_id', n, c2 FROM t UNION ALL SELECT 'start_date', n, c3 FROM t UNION ALL
  SELECT 'end_date', n, c4 FROM t UNION ALL SELECT 'estimated', n, c5 FROM t UNION ALL
  SELECT 'consumption', n, c6 FROM t UNION ALL SELECT 'postcode', n, c7 FROM t UNION ALL
  SELECT 'city', n, c8 FROM t UNION ALL SELECT 'object_type', n, c9 FROM t)
SELECT column_name, n - present AS nulls, n - present > 0 AS any_null,
       round_even(100.0 * present / n, 2) AS pct_present
FROM u
