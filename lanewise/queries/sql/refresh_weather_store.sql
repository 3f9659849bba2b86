WITH answers AS (
    SELECT
        lat_e4, lon_e4, obs_date,
        lat_e4 / 10000 AS climate_lat,
        month(obs_date) AS climate_month,
        first(temp_c ORDER BY fetched_at, reply_id) FILTER (outcome = 'ok') AS real_temp,
        first(rain_mm ORDER BY fetched_at, reply_id) FILTER (outcome = 'ok') AS real_rain
    FROM parse_weather_replies
    ANTI JOIN stored_readings USING (lat_e4, lon_e4, obs_date)
    GROUP BY ALL
)
SELECT *, 'kept' AS action FROM weather_store ANTI JOIN answers USING (lat_e4, lon_e4, obs_date)
UNION ALL
SELECT
    lat_e4, lon_e4, obs_date,
    coalesce(real_temp, estimate.temp_c),
    coalesce(real_rain, estimate.rain_mm),
    CASE
        WHEN real_temp IS NULL THEN 'estimated'
        WHEN marker.temp_c IS NULL THEN 'inserted'
        ELSE 'replaced'
    END
FROM answers
LEFT JOIN weather_store AS marker USING (lat_e4, lon_e4, obs_date),
    LATERAL ($climate) AS estimate
