SELECT *, false AS added FROM stored_geocodes
UNION ALL
SELECT city_key, country_key, centroid_lat, centroid_lon, true
FROM ordered_places ANTI JOIN stored_geocodes USING (city_key, country_key)
