-- The weather for each row of `points`, which has climate_lat, point_lon, day and climate_month.
SELECT
    points.*,
    CASE
        WHEN climate_lat IS NULL OR day IS NULL THEN 'default'
        WHEN stored.temp_c IS NULL THEN 'estimate'
        ELSE 'store'
    END AS weather_source,
    if(weather_source = 'default', 15, coalesce(stored.temp_c, estimate.temp_c)) AS temp_c,
    if(weather_source = 'default', 0, coalesce(stored.rain_mm, estimate.rain_mm)) AS rain_mm
FROM points
LEFT JOIN stored_readings AS stored
    ON lat_e4 = round(climate_lat * 10000) AND lon_e4 = round(point_lon * 10000) AND obs_date = day,
    LATERAL ($climate) AS estimate
