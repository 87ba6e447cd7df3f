-- Count, mean, sample std, min, interpolated quartiles and max of consumption per type.
SELECT object_type, count(consumption) AS n, avg(consumption) AS mean, stddev_samp(consumption) AS std,
       min(consumption) AS min, quantile_cont(consumption, 0.25) AS q25, quantile_cont(consumption, 0.5) AS median,
       quantile_cont(consumption, 0.75) AS q75, max(consumption) AS max
FROM (SELECT DISTINCT * FROM readings) GROUP BY 1
