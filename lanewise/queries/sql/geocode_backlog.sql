SELECT
    city_key,
    country_key,
    CASE
        WHEN stored.city_key IS NULL THEN 'absent'
        WHEN abs(lat - centroid_lat) <= 1e-4 AND abs(lon - centroid_lon) <= 1e-4 THEN 'coarse'
    END AS reason,
    line_count
FROM ordered_places
LEFT JOIN stored_geocodes AS stored USING (city_key, country_key)
WHERE reason NOT NULL
