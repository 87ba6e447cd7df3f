-- Expanding maximal same-region postcode runs gives back the lookup's pairs.
SELECT postcode, region FROM postcodes
