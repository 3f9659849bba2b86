WITH shared AS (
    SELECT * FROM locate_destinations
    QUALIFY first_line_id = max(first_line_id) OVER (PARTITION BY city, country)
)
SELECT
    line_id, dest_lat, dest_lon, coord_source,
    $distance AS distance_km,
    abs(dest_lat) AS dest_lat_abs,
    if(origin_lat > 0 AND dest_lat < 0 OR origin_lat < 0 AND dest_lat > 0, 1, 0) AS cross_hemisphere
FROM clean_lines AS line
JOIN shared ON line.city IS NOT DISTINCT FROM shared.city AND line.country = shared.country
