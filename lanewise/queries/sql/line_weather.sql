WITH points AS (
    SELECT
        line_id,
        coalesce(route.dest_lat, own.dest_lat) AS climate_lat,
        coalesce(route.dest_lon, own.dest_lon) AS point_lon,
        ordered_at::DATE AS day,
        month(ordered_at) AS climate_month
    FROM route_features AS route
    JOIN own_destinations AS own USING (line_id)
    JOIN calendar_features USING (line_id)
)
SELECT * FROM ($weather)
