WITH models AS (SELECT * FROM model_in_use),
inputs AS (
    SELECT
        scenario_id * 101 + pct AS row_id,
        pct::INT AS pct,
        scenario.* REPLACE (
            pct / 100 AS discount_rate,
            pct / 100 * quantity AS discount_x_qty,
            unit_price * quantity * (1 - pct / 100) / greatest(distance_km, 1) AS price_per_km
        )
    FROM scenario_features AS scenario, range(0, 101, 5) AS discounts (pct)
)
SELECT
    scenario_id,
    max(pct) FILTER (unbroken) AS max_discount_pct,
    100 * arg_max(probability, pct) FILTER (unbroken) AS probability_pct
FROM (
    SELECT *, min(predicted) OVER (PARTITION BY scenario_id ORDER BY pct) = 1 AS unbroken
    FROM inputs JOIN ($scores) USING (row_id)
)
GROUP BY scenario_id
