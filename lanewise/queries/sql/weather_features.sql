SELECT
    line_id, temp_c, rain_mm, weather_source,
    (temp_c < 0)::INT AS is_cold,
    (rain_mm > 10)::INT AS is_heavy_rain
FROM line_weather
