WITH flaws AS (
    SELECT
        line_id,
        COLUMNS(line.* EXCLUDE (line_id, order_id, remark, country, city_key, country_key)) IS NULL
            AS 'missing_\0',
        written_country IS NULL AS missing_country,
        order_time NOT NULL AND ordered_at IS NULL AS bad_order_time,
        written_country NOT NULL AND matched_by = 'none' AS unknown_country,
        shipping_mode NOT IN ('Same Day', 'First Class', 'Second Class', 'Standard Class')
            AS unknown_shipping_mode,
        quantity < 1 AS bad_quantity,
        unit_price < 0.01 AS bad_unit_price,
        discount_rate < 0 OR discount_rate > 1 AS bad_discount_rate,
        abs(origin_lat) > 90 OR abs(origin_lon) > 180 AS bad_origin,
        line_id NOT IN (
            SELECT original
            FROM (
                SELECT * EXCLUDE (line_id), min(line_id) AS original FROM order_lines GROUP BY ALL
            )
        ) AS repeated_line
    FROM clean_lines AS line
    JOIN (SELECT line_id, country AS written_country FROM order_lines) USING (line_id)
    JOIN (SELECT line_id, matched_by FROM normalize_country) USING (line_id)
    JOIN calendar_features USING (line_id)
)
SELECT
    rule,
    count(*) FILTER (broken) AS line_count,
    line_count / count(*) AS line_share,
    min(line_id) FILTER (broken) AS first_line_id
FROM flaws UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (line_id))))
GROUP BY rule
