WITH typed AS (
    SELECT DISTINCT
        scenario_id,
        requested_at::DATE AS as_of,
        nullif(trim(COLUMNS(* EXCLUDE (scenario_id, requested_at)), $white_space), '')
    FROM delivery_scenarios
),
patterns AS (SELECT '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS fraction, '^[+-]?\d+$' AS whole),
parsed AS (
    SELECT
        typed.*,
        try_cast(regexp_extract(coalesce(origin_lat, '40.71'), fraction) AS DOUBLE) AS lat,
        try_cast(regexp_extract(coalesce(origin_lon, '-74'), fraction) AS DOUBLE) AS lon,
        try_cast(regexp_extract(coalesce(scheduled_days, '4'), whole) AS INT) AS day_count,
        try_cast(regexp_extract(coalesce(quantity, '1'), whole) AS INT) AS units,
        try_cast(regexp_extract(coalesce(unit_price, '500'), fraction) AS DOUBLE) AS price,
        try_cast(regexp_extract(coalesce(discount_rate, '0.1'), fraction) AS DOUBLE) AS discount
    FROM typed, patterns
),
checked AS (
    SELECT
        scenario_id,
        as_of,
        if(abs(lat) <= 90, lat, NULL) AS origin_lat,
        if(abs(lon) <= 180, lon, NULL) AS origin_lon,
        coalesce(country, 'France') AS country,
        coalesce(city, 'Paris') AS city,
        CASE
            WHEN shipping_mode IN ('Same Day', 'First Class', 'Second Class') THEN shipping_mode
            ELSE 'Standard Class'
        END AS shipping_mode,
        if(day_count >= 1, day_count, NULL) AS scheduled_days,
        coalesce(category, 'Electronics') AS category,
        if(units >= 1, units, NULL) AS quantity,
        if(price >= 0.01 AND isfinite(price), price, NULL) AS unit_price,
        if(discount BETWEEN 0 AND 1, discount, NULL) AS discount_rate
    FROM parsed
)
SELECT
    *,
    concat_ws(
        ',',
        if(discount_rate IS NULL, 'discount_rate', NULL),
        if(origin_lat IS NULL, 'origin_lat', NULL),
        if(origin_lon IS NULL, 'origin_lon', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(scheduled_days IS NULL, 'scheduled_days', NULL),
        if(unit_price IS NULL, 'unit_price', NULL)
    ) AS errors,
    errors = '' AS accepted
FROM checked
