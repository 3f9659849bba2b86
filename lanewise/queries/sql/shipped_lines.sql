-- All that is known of a line before an economic year is chosen.
SELECT *
FROM clean_lines
JOIN calendar_features USING (line_id)
JOIN route_features USING (line_id)
JOIN weather_features USING (line_id)
JOIN (SELECT * EXCLUDE (fuel_x_distance, ship_cost_per_km) FROM price_freight_features)
    USING (line_id)
