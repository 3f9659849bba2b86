-- The labels that the streaming jobs give: each line goes to its own destination.
WITH points AS (
    SELECT
        *,
        dest_lat AS climate_lat,
        dest_lon AS point_lon,
        ordered_at::DATE AS day,
        month(ordered_at) AS climate_month,
        $distance AS distance_km,
        $multiplier AS ship_multiplier
    FROM clean_lines
    JOIN own_destinations USING (line_id)
    JOIN calendar_features USING (line_id)
    JOIN economic_features USING (line_id)
)
SELECT line_id, country, distance_km, temp_c, rain_mm, $profit
FROM ($weather), LATERAL ($tariff)
