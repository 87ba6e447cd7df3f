-- Each object's first non-null value of each attribute over all its readings.
SELECT DISTINCT object_id,
  first_value(estimated IGNORE NULLS) OVER w AS estimated,
  first_value(postcode IGNORE NULLS) OVER w AS postcode,
  first_value(city IGNORE NULLS) OVER w AS city,
  first_value(object_type IGNORE NULLS) OVER w AS object_type
FROM readings
WINDOW w AS (PARTITION BY object_id ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST, consumption_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
