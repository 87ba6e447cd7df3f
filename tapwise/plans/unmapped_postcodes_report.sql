-- Reading postcodes (null included) without a lookup row, with distinct reading counts.
SELECT r.postcode, count(DISTINCT r.consumption_id) AS readings
FROM readings r LEFT JOIN postcodes p ON r.postcode = p.postcode
WHERE p.postcode IS NULL GROUP BY 1
