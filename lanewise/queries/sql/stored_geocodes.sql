SELECT city_key, country_key, if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon
FROM geocode_store
