WITH voters AS (
    SELECT 'country' AS scope, country, '' AS city, market, region FROM clean_lines
    UNION ALL
    SELECT 'city', country, trim(city, $white_space), NULL, region FROM clean_lines
    WHERE city_key NOT NULL
)
SELECT
    scope, country, city,
    first(market ORDER BY market_votes DESC, market) AS market,
    first(region ORDER BY region_votes DESC, region) AS region,
    count(*) AS line_count
FROM (
    SELECT
        *,
        count(market) OVER (PARTITION BY scope, country, city, market) AS market_votes,
        count(region) OVER (PARTITION BY scope, country, city, region) AS region_votes
    FROM voters
)
GROUP BY scope, country, city
