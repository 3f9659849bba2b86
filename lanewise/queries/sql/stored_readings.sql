SELECT * FROM weather_store WHERE NOT (temp_c = 15 AND rain_mm = 0)
