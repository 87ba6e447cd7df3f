-- Distinct readings per object type, null included.
SELECT object_type, count(*) AS readings FROM (SELECT DISTINCT * FROM readings) GROUP BY 1
