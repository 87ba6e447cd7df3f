-- Review rows from 2010 per date and region of the listing's neighbourhood.
SELECT r.review_date, n.region, count(*) AS reviews
FROM reviews r JOIN listings l ON r.listing_id = l.listing_id
JOIN neighbourhood_regions n ON l.neighbourhood = n.neighbourhood
WHERE r.review_date >= DATE '2010-01-01' AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
GROUP BY 1, 2
