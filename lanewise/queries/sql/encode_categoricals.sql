WITH texts AS (
    SELECT coalesce(COLUMNS([
        'payment_type', 'shipping_mode', 'category', 'region', 'city', 'country', 'market',
        'segment', 'department'
    ]), 'Unknown')
    FROM clean_lines
)
SELECT
    feature,
    level_text,
    (row_number() OVER (PARTITION BY feature ORDER BY level_text) - 1)::INT AS code,
    count(*) AS line_count
FROM texts UNPIVOT (level_text FOR feature IN (COLUMNS(*)))
GROUP BY feature, level_text
