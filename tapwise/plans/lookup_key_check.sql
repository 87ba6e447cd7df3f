-- Keys held by more than one row of a lookup table.
SELECT 'postcodes' AS lookup, CAST(postcode AS VARCHAR) AS key, count(*) AS rows FROM postcodes GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'neighbourhood_regions', neighbourhood, count(*) FROM neighbourhood_regions GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'hotel_regions', district_code, count(*) FROM hotel_regions GROUP BY 2 HAVING count(*) > 1
