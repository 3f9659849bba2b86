-- The climate estimate for the surrounding row's climate_lat and climate_month.
SELECT
    printf('%.1f', greatest(-2, 28 - 0.42e0 * degrees)
        + least(18, 2 + 0.22e0 * degrees) * cos((climate_month - warmest) * 2 * pi() / 12)
    )::DOUBLE AS temp_c,
    round_even(round(10 * (
        CASE WHEN degrees < 15 THEN 5.5e0 WHEN degrees < 30 THEN 3e0 ELSE 1.4e0 END
        + CASE WHEN degrees < 15 THEN 2.5e0 WHEN degrees < 30 THEN 1.8e0 ELSE 1e0 END
        * cos((climate_month - warmest - 1) * 2 * pi() / 12)), 6), 0) / 10 AS rain_mm
FROM (SELECT abs(climate_lat) AS degrees, if(climate_lat >= 0, 7, 1) AS warmest)
