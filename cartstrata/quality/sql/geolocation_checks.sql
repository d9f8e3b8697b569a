-- The distance from each zip prefix's kept point to the median of its points.
-- uses: kept_geolocation
WITH points AS (
    SELECT file_pos, geolocation_zip_code_prefix AS zip, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
           TRY_CAST(geolocation_lng AS DOUBLE) AS lng
    FROM raw_geolocation
    WHERE zip IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
), medians AS (
    SELECT zip, count(*) AS points, median(lat) AS median_lat, median(lng) AS median_lng
    FROM points
    GROUP BY zip
)
SELECT medians.*,
       2 * 6371 * asin(sqrt(
           sin(radians(median_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(median_lat)) * sin(radians(median_lng - lng) / 2) ** 2
       )) AS kept_offset_km
FROM medians
LEFT JOIN (SELECT * FROM points SEMI JOIN kept_geolocation USING (file_pos)) USING (zip)
