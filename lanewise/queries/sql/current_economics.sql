SELECT *, gdp_ppp * lpi AS gdp_x_lpi, (inflation > 5)::INT AS inflation_risk
FROM (
    SELECT
        line_id,
        coalesce(gdp_ppp, 25000) AS gdp_ppp,
        coalesce(lpi, 3.2) AS lpi,
        coalesce(inflation, 3.5) AS inflation,
        coalesce(tariff_zone, 'WTO') AS tariff_zone,
        82e0 AS fuel_price
    FROM normalize_country AS line
    LEFT JOIN country_stats AS stats ON stats.country = line.country AND stats_year = 2026
)
