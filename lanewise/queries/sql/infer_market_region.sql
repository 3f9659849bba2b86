WITH spellings AS (
    SELECT scenario_id, city, country AS written FROM validate_scenarios WHERE accepted
),
with_market AS (
    SELECT
        scenario_id,
        canonical AS country,
        spellings.city,
        coalesce(history.market, default_market, 'Europe') AS market,
        CASE
            WHEN history.market NOT NULL THEN 'country_history'
            WHEN default_market NOT NULL THEN 'country_default'
            ELSE 'fallback'
        END AS market_source,
        history.region AS usual_region,
        default_region AS country_region
    FROM spellings
    JOIN ($country_match) USING (written)
    LEFT JOIN modal_geography AS history ON scope = 'country' AND history.country = canonical
    LEFT JOIN geo_areas ON area_level = 'country' AND area_name = canonical
)
SELECT
    placed.* EXCLUDE (usual_region, country_region),
    coalesce(history.region, usual_region, country_region, default_region, 'Western Europe')
        AS region,
    CASE
        WHEN history.region NOT NULL THEN 'city_history'
        WHEN usual_region NOT NULL THEN 'country_history'
        WHEN country_region NOT NULL THEN 'country_default'
        WHEN default_region NOT NULL THEN 'market_default'
        ELSE 'fallback'
    END AS region_source
FROM with_market AS placed
LEFT JOIN modal_geography AS history
    ON scope = 'city' AND history.country = placed.country AND history.city = placed.city
LEFT JOIN geo_areas ON area_level = 'market' AND area_name = placed.market
