coalesce(2 * 6371 * asin(sqrt(
    pow(sin((radians(dest_lat) - radians(origin_lat)) / 2), 2)
    + cos(radians(origin_lat)) * cos(radians(dest_lat))
    * pow(sin((radians(dest_lon) - radians(origin_lon)) / 2), 2))), 5000)
