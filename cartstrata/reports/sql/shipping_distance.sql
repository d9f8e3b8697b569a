-- The distance from each item's seller to its customer.
-- uses: kept_items, kept_orders, kept_sellers, kept_geolocation, account_owners
WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
           TRY_CAST(geolocation_lng AS DOUBLE) AS lng
    FROM kept_geolocation
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
), trips AS (
    SELECT order_id, order_item_id, seller_zip_code_prefix AS seller_zip,
           nullif(regexp_extract(customer_zip_code_prefix, '[0-9]{5}'), '') AS customer_zip
    FROM kept_items
    LEFT JOIN kept_sellers USING (seller_id)
    LEFT JOIN kept_orders USING (order_id)
    LEFT JOIN account_owners USING (customer_id)
)
SELECT trips.*,
       2 * 6371 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
       )) AS distance_km
FROM trips
LEFT JOIN places AS a ON a.zip = seller_zip
LEFT JOIN places AS b ON b.zip = customer_zip
