-- Listing neighbourhood names (null included) without a region, with listing counts.
SELECT l.neighbourhood, count(*) AS listings
FROM listings l LEFT JOIN neighbourhood_regions n ON l.neighbourhood = n.neighbourhood
WHERE n.neighbourhood IS NULL GROUP BY 1
