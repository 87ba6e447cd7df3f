-- Hotels, rooms and beds per region over a full outer join of hotels and regions.
SELECT hr.region, count(h.hotel_no) AS hotels, CAST(coalesce(sum(h.rooms), 0) AS BIGINT) AS rooms,
       CAST(coalesce(sum(h.beds), 0) AS BIGINT) AS beds
FROM hotels h FULL OUTER JOIN hotel_regions hr ON h.district_code = hr.district_code
GROUP BY 1
