SELECT
    line_id,
    CASE
        WHEN regexp_full_match(order_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            AND NOT contains(order_time, '/0000')
        THEN try_strptime(order_time, '%m/%d/%Y %H:%M')
    END AS ordered_at,
    coalesce(month(ordered_at), 1)::INT AS order_month,
    coalesce(quarter(ordered_at), 1)::INT AS order_quarter,
    coalesce(isodow(ordered_at) - 1, 0)::INT AS order_day_of_week,
    (order_day_of_week >= 5)::INT AS is_weekend_order,
    (order_month IN (10, 11, 12, 1))::INT AS is_peak_season
FROM order_lines
