SELECT obj_class, year, demand, 'actual' AS type, NULL::VARCHAR AS edition FROM planning WHERE lower(trim(kind)) = 'delivered'
UNION ALL
SELECT obj_class, year, demand, 'forecast', lower(trim(kind)) FROM planning WHERE trim(kind) ILIKE 'forecast%'
