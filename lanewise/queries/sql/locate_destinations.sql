WITH places AS (
    SELECT
        min(line_id) AS first_line_id, city, country, region, market, count(*) AS line_count,
        city_key, country_key
    FROM clean_lines
    GROUP BY ALL
)
SELECT
    first_line_id, city, country, region, market, line_count,
    coalesce(s.lat, c.lat, r.lat, m.lat) AS dest_lat,
    coalesce(s.lon, c.lon, r.lon, m.lon) AS dest_lon,
    coalesce(if(s.lat NOT NULL, 'store', NULL), c.area_level, r.area_level, m.area_level, 'none')
        AS coord_source
FROM places
LEFT JOIN (SELECT * FROM stored_geocodes WHERE lat + lon NOT NULL) AS s
    USING (city_key, country_key)
LEFT JOIN centroids AS c ON c.area_level = 'country' AND c.area_name = country
LEFT JOIN centroids AS r ON r.area_level = 'region' AND r.area_name = trim(region, $white_space)
LEFT JOIN centroids AS m ON m.area_level = 'market' AND m.area_name = trim(market, $white_space)
