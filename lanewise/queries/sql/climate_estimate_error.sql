SELECT
    CASE
        WHEN abs(climate_lat) < 15 THEN 'low' WHEN abs(climate_lat) < 30 THEN 'middle' ELSE 'high'
    END AS band,
    if(climate_lat >= 0, 'north', 'south') AS hemisphere,
    climate_month::INT AS obs_month,
    count(*) AS reading_count,
    avg(estimate.temp_c - reading.temp_c) AS temp_bias,
    avg(abs(estimate.temp_c - reading.temp_c)) AS temp_mae,
    avg(estimate.rain_mm - reading.rain_mm) AS rain_bias,
    avg(abs(estimate.rain_mm - reading.rain_mm)) AS rain_mae,
    count(*) FILTER ((estimate.rain_mm > 5) <> (reading.rain_mm > 5)) AS penalty_mismatch_count
FROM (
    SELECT *, lat_e4 / 10000 AS climate_lat, month(obs_date) AS climate_month FROM stored_readings
) AS reading,
    LATERAL ($climate) AS estimate
GROUP BY ALL
