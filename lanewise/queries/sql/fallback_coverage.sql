SELECT
    country, coord_source, weather_source,
    count(*) AS line_count,
    count(DISTINCT city_key) AS city_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share,
    country IN (SELECT country FROM country_stats WHERE stats_year = 2018) AS has_stats
FROM shipped_lines
GROUP BY country, coord_source, weather_source
