WITH best AS (
    SELECT *
    FROM parse_geocode_replies
    JOIN (SELECT DISTINCT reply_id, country FROM geocode_replies) USING (reply_id)
    QUALIFY row_number() OVER (
        PARTITION BY city_key, country_key ORDER BY outcome = 'ok' DESC, fetched_at, reply_id
    ) = 1
),
decided AS (
    SELECT
        city_key, country_key, stored, best, centroid,
        CASE
            WHEN stored.city_key IS NULL THEN if(outcome = 'ok', 'inserted', 'fallback')
            WHEN outcome = 'ok' AND abs(stored.lat - centroid.lat) <= 1e-4
                AND abs(stored.lon - centroid.lon) <= 1e-4 THEN 'replaced'
            ELSE 'kept'
        END AS action
    FROM stored_geocodes AS stored
    FULL JOIN best USING (city_key, country_key)
    LEFT JOIN centroids AS centroid ON area_level = 'country' AND area_name = country
)
SELECT
    city_key,
    country_key,
    CASE action WHEN 'kept' THEN stored.lat WHEN 'fallback' THEN centroid.lat ELSE best.lat END
        AS lat,
    CASE action WHEN 'kept' THEN stored.lon WHEN 'fallback' THEN centroid.lon ELSE best.lon END
        AS lon,
    action
FROM decided
