SELECT
    line_id,
    coalesce(unit_price, 0) * greatest(quantity, 1) * (1 - coalesce(discount_rate, 0)) AS net_value,
    net_value / greatest(distance_km, 1) AS price_per_km,
    coalesce(discount_rate, 0) * greatest(quantity, 1) AS discount_x_qty,
    (coalesce(price, 60) / 60) * (greatest(distance_km, 1) / 1000) AS fuel_x_distance,
    $multiplier AS ship_multiplier,
    $service_rank AS ship_sla_rank,
    ship_multiplier * coalesce(price, 60) / greatest(distance_km, 1) AS ship_cost_per_km
FROM clean_lines
JOIN route_features USING (line_id)
JOIN calendar_features USING (line_id)
LEFT JOIN fuel_prices ON price_year = 2018 AND price_month = order_month
