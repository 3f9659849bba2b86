SELECT line_id, canonical AS country, matched_by
FROM order_lines
JOIN order_countries ON written IS NOT DISTINCT FROM order_lines.country
