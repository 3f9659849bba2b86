SELECT *, 'kept' AS action FROM weather_store
ANTI JOIN weather_backlog USING (lat_e4, lon_e4, obs_date)
UNION ALL
SELECT lat_e4, lon_e4, obs_date, temp_c, rain_mm, if(reason = 'absent', 'inserted', 'replaced')
FROM (
    SELECT *, lat_e4 / 10000 AS climate_lat, month(obs_date) AS climate_month FROM weather_backlog
),
    LATERAL ($climate)
