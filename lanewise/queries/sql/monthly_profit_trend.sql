WITH months AS (
    SELECT
        coalesce(market, 'Unknown') AS market,
        date_trunc('month', ordered_at)::DATE AS month_start,
        count(*) AS line_count,
        sum(label) AS profitable,
        sum(adjusted_profit) AS total_adjusted_profit
    FROM labelled_lines
    WHERE ordered_at NOT NULL
    GROUP BY 1, 2
)
SELECT
    market, month_start, line_count,
    profitable / line_count AS profitable_share,
    total_adjusted_profit,
    sum(profitable) OVER recent / sum(line_count) OVER recent AS trailing_share
FROM months
WINDOW recent AS (PARTITION BY market ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
