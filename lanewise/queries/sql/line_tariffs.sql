SELECT line_id, tariff_zone, free_trade, tariff_rate, tariff_penalty
FROM clean_lines JOIN economic_features USING (line_id), LATERAL ($tariff)
