WITH listed AS (
    SELECT
        model_id,
        (generate_subscripts(features, 1) - 1)::INT AS feature_index,
        unnest(features, max_depth := 2)
    FROM saved_models
),
given AS (
    SELECT *
    FROM (
        SELECT scenario_id, COLUMNS(* EXCLUDE (
            scenario_id, net_value, distance_penalty, weather_penalty, tariff_penalty, total_penalty
        ))::VARCHAR
        FROM scenario_features
    )
    UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE (scenario_id))))
)
SELECT
    model_id, scenario_id, feature_index, name AS feature,
    if(categorical, coalesce(text, 'Unknown'), NULL) AS text_value,
    if(categorical, NULL, coalesce(text::DOUBLE, train_median, 0)) AS number_value,
    text IS NULL AS stand_in
FROM (SELECT scenario_id FROM scenario_features)
CROSS JOIN listed
LEFT JOIN given USING (scenario_id, name)
