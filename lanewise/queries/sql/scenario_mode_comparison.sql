WITH models AS (SELECT * FROM model_in_use),
inputs AS (
    SELECT
        scenario_id * 4 + speed AS row_id,
        scenario.* REPLACE (
            mode AS shipping_mode,
            speed AS ship_sla_rank,
            multiplier * fuel_price / greatest(distance_km, 1) AS ship_cost_per_km,
            (distance_km / 1000) * (fuel_price / 60) * multiplier + weather_penalty + tariff_penalty
                AS total_penalty
        )
    FROM scenario_features AS scenario CROSS JOIN shipping_modes
)
SELECT
    scenario_id, shipping_mode, total_penalty,
    100 * probability AS probability_pct,
    predicted = 1 AS profitable,
    profitable AND sum(predicted) OVER (PARTITION BY scenario_id ORDER BY ship_sla_rank) = 1
        AS recommended
FROM inputs JOIN ($scores) USING (row_id)
