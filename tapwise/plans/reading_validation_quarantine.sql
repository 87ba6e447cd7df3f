-- The first broken rule of each failing distinct reading.
WITH r AS (SELECT DISTINCT rd.*, p.postcode IS NOT NULL AS mapped
           FROM readings rd LEFT JOIN postcodes p ON rd.postcode = p.postcode),
c AS (
  SELECT consumption_id,
    CASE WHEN start_date IS NULL THEN 'null_start'
         WHEN end_date IS NULL THEN 'null_end'
         WHEN end_date < start_date THEN 'reversed'
         WHEN end_date = start_date THEN 'zero_length'
         WHEN consumption IS NULL THEN 'null_consumption'
         WHEN NOT mapped THEN 'unmapped_postcode'
         WHEN object_type IS NULL OR object_type NOT IN ('HHO', 'HHB', 'GZB', 'KZB', 'KZO') THEN 'out_of_scope_type'
    END AS reason
  FROM r)
SELECT consumption_id, reason FROM c WHERE reason IS NOT NULL
