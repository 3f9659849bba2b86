WITH located AS (
    SELECT
        scenario.* EXCLUDE (country), placed.country, market, region, department,
        coalesce(stored.lat, centroid.lat, 0) AS dest_lat,
        coalesce(stored.lon, centroid.lon, 0) AS dest_lon,
        coalesce(gdp_ppp, 25000) AS gdp_ppp,
        coalesce(lpi, 3.2) AS lpi,
        coalesce(inflation, 3.5) AS inflation,
        coalesce(tariff_zone, 'WTO') AS tariff_zone
    FROM validate_scenarios AS scenario
    JOIN infer_market_region AS placed USING (scenario_id)
    JOIN infer_department USING (scenario_id)
    LEFT JOIN stored_geocodes AS stored
        ON city_key = lower(placed.city) AND country_key = lower(trim(placed.country, $white_space))
        AND stored.lat + stored.lon NOT NULL
    LEFT JOIN centroids AS centroid ON area_level = 'country' AND area_name = placed.country
    LEFT JOIN country_stats AS stats ON stats.country = placed.country AND stats_year = 2026
),
points AS (
    SELECT
        *,
        dest_lat AS climate_lat,
        dest_lon AS point_lon,
        as_of AS day,
        month(as_of) AS climate_month,
        $distance AS distance_km,
        $multiplier AS ship_multiplier,
        82e0 AS fuel_price,
        unit_price * quantity * (1 - discount_rate) AS item_total
    FROM located
)
SELECT
    scenario_id, 'DEBIT' AS payment_type, shipping_mode, category, region, city, country, market,
    'Consumer' AS segment, department,
    quantity::DOUBLE AS quantity, unit_price, discount_rate, origin_lat, origin_lon,
    scheduled_days::DOUBLE AS scheduled_days,
    distance_km, fuel_price, gdp_ppp, lpi, temp_c, rain_mm,
    month(as_of)::INT AS order_month,
    (order_month IN (10, 11, 12, 1))::INT AS is_peak_season,
    (isodow(as_of) - 1)::INT AS order_day_of_week,
    (order_day_of_week >= 5)::INT AS is_weekend_order,
    quarter(as_of)::INT AS order_quarter,
    item_total / greatest(distance_km, 1) AS price_per_km,
    discount_rate * quantity AS discount_x_qty,
    (fuel_price / 60) * (greatest(distance_km, 1) / 1000) AS fuel_x_distance,
    $service_rank AS ship_sla_rank,
    ship_multiplier * fuel_price / greatest(distance_km, 1) AS ship_cost_per_km,
    gdp_ppp * lpi AS gdp_x_lpi,
    (inflation > 5)::INT AS inflation_risk,
    (temp_c < 0)::INT AS is_cold,
    (rain_mm > 10)::INT AS is_heavy_rain,
    abs(dest_lat) AS dest_lat_abs,
    (origin_lat * dest_lat < 0)::INT AS cross_hemisphere,
    item_total AS net_value,
    (distance_km / 1000) * (fuel_price / 60) * ship_multiplier AS distance_penalty,
    if(rain_mm > 5, 2e0, 0e0) AS weather_penalty,
    tariff_penalty,
    distance_penalty + weather_penalty + tariff_penalty AS total_penalty
FROM ($weather), LATERAL ($tariff)
