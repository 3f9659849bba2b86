WITH lanes AS (
    SELECT
        country, city_key, origin_lat, origin_lon,
        count(*) AS line_count,
        sum(adjusted_profit) AS total_adjusted_profit,
        sum(total_penalty) AS total_penalty
    FROM labelled_lines
    WHERE city_key NOT NULL AND origin_lat + origin_lon + adjusted_profit NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    row_number() OVER (
        PARTITION BY country ORDER BY total_adjusted_profit, city_key, origin_lat, origin_lon
    )::INT AS lane_rank,
    * EXCLUDE (country)
FROM lanes
WHERE total_adjusted_profit < 0
QUALIFY lane_rank <= 10
