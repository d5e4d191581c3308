-- Other stores within 10 km of each store, by comparing all places with each other.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_item_number ORDER BY fetched_at DESC) AS rn
        FROM liquor_sales) WHERE rn = 1
),
located AS (
    SELECT store_number, fetched_at, store_location,
           TRY_CAST(regexp_extract(store_location, '^POINT \((-?[0-9.]+) (-?[0-9.]+)\)$', 1) AS DOUBLE) AS longitude,
           TRY_CAST(regexp_extract(store_location, '^POINT \((-?[0-9.]+) (-?[0-9.]+)\)$', 2) AS DOUBLE) AS latitude
    FROM liquor_sales
),
place AS (
    SELECT store_number, longitude, latitude FROM (
        SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY fetched_at DESC, store_location DESC) AS rn
        FROM located WHERE abs(longitude) <= 180 AND abs(latitude) <= 90) WHERE rn = 1
),
money AS (SELECT store_number, sum(sale_dollars) AS dollars FROM cur GROUP BY 1),
near AS (
    SELECT a.store_number, b.store_number AS other,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
    FROM place a JOIN place b ON a.store_number <> b.store_number
)
SELECT p.store_number, any_value(longitude) AS longitude, any_value(latitude) AS latitude, count(n.other) AS neighbours,
       min(n.km) AS nearest_km, coalesce(sum(m.dollars), 0)::DECIMAL(38,2) AS neighbour_dollars
FROM place p LEFT JOIN near n ON n.store_number = p.store_number AND n.km <= 10 LEFT JOIN money m ON m.store_number = n.other
GROUP BY p.store_number
