WITH dated AS (SELECT *, coalesce(year(ordered_at), 2018)::INT AS economic_year FROM shipped_lines),
priced AS (
    SELECT dated.*, tariff_zone, lpi, coalesce(price, 60) AS fuel_price
    FROM dated
    JOIN economic_features USING (line_id)
    LEFT JOIN fuel_prices ON price_year = economic_year AND price_month = order_month
    WHERE economic_year <= 2018
    UNION ALL
    SELECT dated.*, tariff_zone, lpi, fuel_price
    FROM dated JOIN current_economics USING (line_id)
    WHERE economic_year > 2018
)
SELECT
    line_id, economic_year, fuel_price, own.adjusted_profit, own.label,
    own.label <> usual.label AS label_changed
FROM (SELECT line_id, economic_year, fuel_price, $profit FROM priced, LATERAL ($tariff)) AS own
JOIN profit_label AS usual USING (line_id)
