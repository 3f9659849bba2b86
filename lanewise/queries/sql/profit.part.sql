(distance_km / 1000) * (fuel_price / 60) * ship_multiplier AS distance_penalty,
if(rain_mm > 5, 2e0, 0e0) AS weather_penalty,
tariff_penalty,
distance_penalty + weather_penalty + tariff_penalty AS total_penalty,
order_profit - distance_penalty - weather_penalty - tariff_penalty AS adjusted_profit,
if(adjusted_profit >= 0, 1, 0) AS label
