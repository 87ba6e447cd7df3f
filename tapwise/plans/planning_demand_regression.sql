WITH known AS (
    SELECT obj_class, CAST(year AS DOUBLE) AS x, demand AS y,
           row_number() OVER (PARTITION BY obj_class ORDER BY year, row_no) % 5 = 0 AS test
    FROM planning WHERE obj_class IS NOT NULL AND year IS NOT NULL AND demand IS NOT NULL
), line AS (
    SELECT obj_class,
           CASE WHEN count(DISTINCT x) FILTER (NOT test) > 1 THEN regr_slope(y, x) FILTER (NOT test) END AS slope,
           CASE WHEN count(DISTINCT x) FILTER (NOT test) > 1 THEN regr_intercept(y, x) FILTER (NOT test) END AS intercept
    FROM known GROUP BY obj_class
), errors AS (
    SELECT known.*, slope, intercept, y - intercept - slope * x AS e FROM known JOIN line USING (obj_class)
)
SELECT obj_class,
       count(*) FILTER (NOT test) AS n_train,
       count(*) FILTER (test) AS n_test,
       any_value(slope) AS slope,
       any_value(intercept) AS intercept,
       1 - sum(e * e) FILTER (NOT test) / nullif(var_pop(y) FILTER (NOT test) * count(*) FILTER (NOT test), 0) AS r2_train,
       1 - sum(e * e) FILTER (test) / nullif(var_pop(y) FILTER (test) * count(*) FILTER (test), 0) AS r2_test,
       avg(abs(e)) FILTER (test) AS mae,
       sqrt(avg(e * e) FILTER (test)) AS rmse
FROM errors GROUP BY obj_class
