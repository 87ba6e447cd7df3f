WITH r AS (
    SELECT *, consumption / days AS rate, row_number() OVER (PARTITION BY object_id ORDER BY end_date DESC, start_date DESC, consumption_id DESC) AS k
    FROM (SELECT DISTINCT consumption_id, object_id, start_date, end_date, consumption, end_date - start_date AS days FROM readings
          WHERE consumption IS NOT NULL AND start_date < end_date)
), fence AS (
    SELECT object_id, quantile_cont(rate, 0.75) + 1.5 * (quantile_cont(rate, 0.75) - quantile_cont(rate, 0.25)) AS upper
    FROM r WHERE k > 1 GROUP BY 1 HAVING count(*) >= 4
)
SELECT object_id, consumption_id, end_date, rate, upper, (rate - upper) * days AS excess FROM r JOIN fence USING (object_id) WHERE k = 1 AND rate > upper
