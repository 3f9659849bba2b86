-- The tariff for the surrounding row's tariff_zone, lpi, category and item_total.
SELECT
    tariff_zone IN ('NAFTA', 'USMCA', 'US_TERRITORY') AS free_trade,
    CASE category
        WHEN 'Electronics' THEN 0e0 WHEN 'Computers' THEN 0e0 WHEN 'Clothing' THEN 0.12e0
        WHEN 'Furniture' THEN 0.1e0 WHEN 'Sporting' THEN 0.08e0 ELSE 0.05e0
    END AS tariff_rate,
    if(free_trade, 0, item_total * tariff_rate * (1 + greatest(0, (3 - lpi) * 0.02e0)))
        AS tariff_penalty
