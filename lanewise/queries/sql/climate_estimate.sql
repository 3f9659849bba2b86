SELECT city_key, country_key, climate_month::INT AS climate_month, temp_c, rain_mm
FROM (SELECT *, lat AS climate_lat FROM stored_geocodes WHERE lat NOT NULL),
    range(1, 13) AS months (climate_month),
    LATERAL ($climate)
