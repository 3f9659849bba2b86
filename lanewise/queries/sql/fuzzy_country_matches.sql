SELECT
    raw_name,
    canonical AS country,
    coalesce(method, 'none') AS method,
    if(method = 'similar', best_similarity, NULL) AS similarity,
    count(*) AS line_count
FROM order_lines
JOIN order_countries ON written = order_lines.country
WHERE raw_name NOT NULL AND matched_by IN ('fuzzy', 'none')
GROUP BY ALL
