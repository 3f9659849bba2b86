-- The order lines with canonical countries, place keys, and null for NaN.
SELECT
    order_lines.* REPLACE (
        normalize_country.country AS country,
        if(isnan(unit_price), NULL, unit_price) AS unit_price,
        if(isnan(discount_rate), NULL, discount_rate) AS discount_rate,
        if(isnan(origin_lat), NULL, origin_lat) AS origin_lat,
        if(isnan(origin_lon), NULL, origin_lon) AS origin_lon,
        if(isnan(item_total), NULL, item_total) AS item_total,
        if(isnan(order_profit), NULL, order_profit) AS order_profit
    ),
    nullif(lower(trim(city, $white_space)), '') AS city_key,
    lower(trim(normalize_country.country, $white_space)) AS country_key
FROM order_lines
JOIN normalize_country USING (line_id)
