SELECT *, gdp_ppp * lpi AS gdp_x_lpi, (inflation > 5)::INT AS inflation_risk
FROM (
    SELECT
        line_id,
        coalesce(gdp_ppp, 15000) AS gdp_ppp,
        coalesce(lpi, 2.8) AS lpi,
        coalesce(inflation, 3) AS inflation,
        coalesce(tariff_zone, 'WTO') AS tariff_zone,
        coalesce(price, 60) AS fuel_price
    FROM normalize_country AS line
    JOIN calendar_features USING (line_id)
    LEFT JOIN country_stats AS stats ON stats.country = line.country AND stats_year = 2018
    LEFT JOIN fuel_prices ON price_year = 2018 AND price_month = order_month
)
