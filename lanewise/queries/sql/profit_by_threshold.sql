SELECT
    pct::INT AS threshold_pct,
    count(*) FILTER (declined) AS declined_count,
    coalesce(-sum(adjusted_profit) FILTER (declined AND adjusted_profit < 0), 0) AS avoided_loss,
    coalesce(sum(adjusted_profit) FILTER (declined AND adjusted_profit > 0), 0) AS forgone_profit,
    coalesce(sum(adjusted_profit) FILTER (NOT declined), 0) AS remaining_profit
FROM score_order_lines
JOIN profit_label USING (line_id),
    range(5, 95) AS grid (pct),
    LATERAL (SELECT probability < pct / 100 AS declined)
GROUP BY pct
