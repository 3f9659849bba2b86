SELECT
    ordered_at::DATE AS order_date,
    coalesce(market, 'Unknown') AS market,
    count(*) AS line_count,
    count(*) FILTER (label = 0) AS loss_count,
    sum(total_penalty) AS total_penalty,
    sum(adjusted_profit) AS total_adjusted_profit
FROM independent_labels
JOIN order_lines USING (line_id)
JOIN calendar_features USING (line_id)
WHERE ordered_at NOT NULL
GROUP BY 1, 2
