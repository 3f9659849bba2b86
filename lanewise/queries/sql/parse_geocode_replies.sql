WITH replies AS (
    SELECT DISTINCT
        *,
        if(json_valid(body), body, NULL)::JSON AS document,
        try_cast(document ->> '$[0].lat' AS DOUBLE) AS found_lat,
        try_cast(document ->> '$[0].lon' AS DOUBLE) AS found_lon
    FROM geocode_replies
)
SELECT
    reply_id,
    fetched_at,
    lower(trim(city, $white_space)) AS city_key,
    lower(trim(country, $white_space)) AS country_key,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'no_hit'
        WHEN isfinite(found_lat) AND isfinite(found_lon) THEN 'ok'
        ELSE 'malformed'
    END AS outcome,
    if(outcome = 'ok', found_lat, NULL) AS lat,
    if(outcome = 'ok', found_lon, NULL) AS lon
FROM replies
