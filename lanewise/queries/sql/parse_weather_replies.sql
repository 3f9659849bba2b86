WITH replies AS (
    SELECT DISTINCT
        *,
        if(json_valid(body), body, NULL)::JSON AS document,
        document -> '$.daily.temperature_2m_mean' AS temps,
        document -> '$.daily.rain_sum' AS rains,
        json_type(document) = 'OBJECT'
            AND coalesce(json_type(document, '$.daily'), 'OBJECT') = 'OBJECT'
            AND coalesce(json_type(temps), 'NULL') IN ('NULL', 'ARRAY')
            AND coalesce(json_type(rains), 'NULL') IN ('NULL', 'ARRAY')
            AND coalesce(json_type(temps, '$[0]'), 'NULL')
                IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(rains, '$[0]'), 'NULL')
                IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            AS well_formed,
        coalesce(try_cast(temps ->> '$[0]' AS DOUBLE), 15) AS found_temp,
        coalesce(try_cast(rains ->> '$[0]' AS DOUBLE), 0) AS found_rain
    FROM weather_replies
)
SELECT
    reply_id,
    fetched_at,
    round(lat * 10000)::BIGINT AS lat_e4,
    round(lon * 10000)::BIGINT AS lon_e4,
    obs_date,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN found_temp = 15 AND found_rain = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    if(outcome IN ('ok', 'empty'), found_temp, NULL) AS temp_c,
    if(outcome IN ('ok', 'empty'), found_rain, NULL) AS rain_mm
FROM replies
