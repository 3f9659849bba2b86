WITH repriced AS (
    SELECT
        coalesce(shipping_mode, 'Unknown') AS shipping_mode,
        price::INT AS fuel_price,
        label,
        order_profit - (distance_km / 1000) * (price / 60) * ship_multiplier - weather_penalty
            - tariff_penalty AS profit,
        coalesce(profit >= 0, false) AS profitable
    FROM labelled_lines, range(30, 121, 10) AS prices (price)
)
SELECT
    shipping_mode,
    fuel_price,
    count(*) AS line_count,
    count(*) FILTER (profitable) AS profitable_count,
    count(*) FILTER (label = 1 AND NOT profitable) AS lost_count,
    count(*) FILTER (label = 0 AND profitable) AS gained_count,
    sum(profit) AS total_adjusted_profit
FROM repriced
GROUP BY ALL
