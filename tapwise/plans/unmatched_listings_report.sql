-- Review listing ids without a listing, with review row counts.
SELECT r.listing_id, count(*) AS reviews FROM reviews r LEFT JOIN listings l ON r.listing_id = l.listing_id
WHERE l.listing_id IS NULL GROUP BY 1
