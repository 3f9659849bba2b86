SELECT
    country,
    CASE greatest(distance_penalty, weather_penalty, tariff_penalty)
        WHEN distance_penalty THEN 'distance' WHEN weather_penalty THEN 'weather' ELSE 'tariff'
    END AS main_cause,
    count(*) AS line_count,
    sum(order_profit) AS booked_profit,
    sum(adjusted_profit) AS adjusted_profit,
    count(*) / min(country_lines) AS country_share
FROM (SELECT *, count(*) OVER (PARTITION BY country) AS country_lines FROM labelled_lines)
WHERE order_profit >= 0 AND adjusted_profit < 0
GROUP BY 1, 2
