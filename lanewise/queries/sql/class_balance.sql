SELECT
    label,
    count(line_id) AS line_count,
    line_count / (SELECT count(*) FROM order_lines) AS line_share,
    count(line_id) - count(adjusted_profit) AS undecided_count
FROM (VALUES (0), (1)) AS labels (label)
LEFT JOIN profit_label USING (label)
GROUP BY label
