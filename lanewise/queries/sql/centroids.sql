SELECT area_level, area_name, lat, lon FROM geo_areas WHERE lat NOT NULL AND lon NOT NULL
