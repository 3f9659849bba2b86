SELECT
    coalesce(market, 'Unknown') AS market,
    coalesce(shipping_mode, 'Unknown') AS shipping_mode,
    count(*) AS line_count,
    sum(label)::BIGINT AS profitable_count,
    avg(label) AS profitable_share,
    avg(distance_penalty) AS mean_distance_penalty,
    avg(weather_penalty) AS mean_weather_penalty,
    avg(tariff_penalty) AS mean_tariff_penalty,
    sum(adjusted_profit) AS total_adjusted_profit
FROM labelled_lines
GROUP BY 1, 2
