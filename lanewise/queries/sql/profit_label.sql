SELECT line_id, $profit
FROM shipped_lines JOIN economic_features USING (line_id), LATERAL ($tariff)
