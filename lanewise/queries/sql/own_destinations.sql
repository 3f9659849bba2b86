-- Each line with the point found for its own city, country, region and market.
SELECT line_id, dest_lat, dest_lon
FROM clean_lines AS line
JOIN locate_destinations AS place
    ON line.city IS NOT DISTINCT FROM place.city AND line.country = place.country
    AND line.region IS NOT DISTINCT FROM place.region
    AND line.market IS NOT DISTINCT FROM place.market
