SELECT
    lat_e4, lon_e4, obs_date,
    if(temp_c IS NULL, 'absent', 'marker') AS reason,
    count(*) AS line_count
FROM (
    SELECT
        round(climate_lat * 10000)::BIGINT AS lat_e4,
        round(point_lon * 10000)::BIGINT AS lon_e4,
        day AS obs_date
    FROM line_weather
    WHERE weather_source = 'estimate'
)
LEFT JOIN weather_store USING (lat_e4, lon_e4, obs_date)
GROUP BY ALL
