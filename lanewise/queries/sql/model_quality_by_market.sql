WITH models AS (SELECT * FROM saved_models),
inputs AS (SELECT line_id AS row_id, * EXCLUDE (line_id) FROM enrich_orders),
scored AS (
    SELECT (model_id, market) AS part, model_id, market, label, probability, predicted
    FROM inputs JOIN ($scores) USING (row_id)
)
SELECT
    model_id,
    market,
    count(*) AS line_count,
    avg(label) AS prevalence,
    avg(predicted) AS predicted_share,
    avg((label = predicted)::INT) AS accuracy,
    min(roc_auc) AS roc_auc,
    avg(pow(probability - label, 2)) AS brier_score
FROM scored JOIN ($ranking) USING (part)
GROUP BY model_id, market
