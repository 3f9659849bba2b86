SELECT
    order_id,
    count(*) AS line_count,
    count(*) FILTER (line.adjusted_profit < 0) AS losing_count,
    count(*) - count(line.adjusted_profit) AS undecided_count,
    sum(order_profit) FILTER (line.adjusted_profit NOT NULL) AS booked_profit,
    sum(line.adjusted_profit) AS adjusted_profit,
    -sum(least(line.adjusted_profit, 0)) AS lost_on_losing_lines
FROM labelled_lines AS line
GROUP BY order_id
