WITH models AS (SELECT * FROM model_in_use),
inputs AS (SELECT scenario_id AS row_id, * EXCLUDE (scenario_id) FROM scenario_features)
SELECT
    row_id AS scenario_id, country, city, market, region, distance_km, net_value, fuel_price,
    temp_c, rain_mm, distance_penalty, weather_penalty, tariff_penalty, total_penalty,
    100 * probability AS probability_pct,
    100 * threshold AS threshold_pct,
    if(predicted = 1, 'EFFICIENT / PROFITABLE', 'RISKY / LOSS-MAKING') AS verdict
FROM inputs JOIN ($scores) USING (row_id)
