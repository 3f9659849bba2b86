-- The enriched table, given `economics` with the columns of economic_features.
SELECT
    line_id,
    coalesce(payment_type, 'Unknown') AS payment_type,
    coalesce(shipping_mode, 'Unknown') AS shipping_mode,
    coalesce(category, 'Unknown') AS category,
    coalesce(region, 'Unknown') AS region,
    coalesce(city, 'Unknown') AS city,
    country,
    coalesce(market, 'Unknown') AS market,
    coalesce(segment, 'Unknown') AS segment,
    coalesce(department, 'Unknown') AS department,
    filled.quantity, filled.unit_price, filled.discount_rate,
    filled.origin_lat, filled.origin_lon, filled.scheduled_days,
    distance_km, fuel_price, gdp_ppp, lpi, temp_c, rain_mm,
    order_month, is_peak_season, order_day_of_week, is_weekend_order, order_quarter,
    price_per_km,
    discount_x_qty,
    (fuel_price / 60) * (greatest(distance_km, 1) / 1000) AS fuel_x_distance,
    ship_sla_rank,
    ship_multiplier * fuel_price / greatest(distance_km, 1) AS ship_cost_per_km,
    gdp_x_lpi, inflation_risk, is_cold, is_heavy_rain, filled.dest_lat_abs, cross_hemisphere, label
FROM shipped_lines
JOIN economics USING (line_id)
JOIN impute_medians AS filled USING (line_id),
    LATERAL (SELECT $profit FROM ($tariff))
