SELECT
    line_id,
    arg_min(mode, speed) FILTER (profit >= 0) AS best_mode,
    arg_min(profit, speed) FILTER (profit >= 0) AS best_adjusted_profit,
    label = 0 AND best_mode NOT NULL AS rescued
FROM labelled_lines
CROSS JOIN shipping_modes,
    LATERAL (
        SELECT order_profit - (distance_km / 1000) * (fuel_price / 60) * multiplier
            - weather_penalty - tariff_penalty AS profit
    )
GROUP BY line_id, label
