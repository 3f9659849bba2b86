WITH raw AS (
    SELECT
        line_id, quantity::DOUBLE AS quantity, unit_price, discount_rate, origin_lat, origin_lon,
        scheduled_days::DOUBLE AS scheduled_days, dest_lat_abs
    FROM clean_lines JOIN route_features USING (line_id)
),
filled AS (
    SELECT
        line_id,
        coalesce(COLUMNS(* EXCLUDE (line_id)), median(COLUMNS(* EXCLUDE (line_id))) OVER ()),
        list_count([*COLUMNS(* EXCLUDE (line_id))]) AS present
    FROM raw
)
SELECT
    * EXCLUDE (present),
    (list_count([*COLUMNS(* EXCLUDE (line_id, present))]) - present)::INT AS filled_count
FROM filled
