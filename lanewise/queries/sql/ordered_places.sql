SELECT
    city_key, country_key, min(lat) AS centroid_lat, min(lon) AS centroid_lon, count(*) AS line_count
FROM clean_lines
LEFT JOIN centroids ON area_level = 'country' AND area_name = country
WHERE city_key NOT NULL
GROUP BY ALL
