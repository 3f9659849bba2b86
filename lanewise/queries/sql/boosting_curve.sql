WITH models AS (SELECT * FROM model_in_use),
inputs AS (SELECT line_id AS row_id, * EXCLUDE (line_id) FROM enrich_orders),
paths AS (SELECT row_id, base_margin, list(leaf ORDER BY tree) AS path FROM ($leaves) GROUP BY ALL),
scored AS (
    SELECT
        part,
        label,
        1 / (1 + exp(-list_reduce(path[:part], lambda total, leaf: total + leaf, base_margin)))
            AS probability
    FROM (SELECT *, generate_subscripts(path, 1) AS part FROM paths)
    JOIN (SELECT row_id, label FROM inputs) USING (row_id)
)
SELECT
    part::INT AS tree_count,
    min(roc_auc) AS roc_auc,
    avg(pow(probability - label, 2)) AS brier_score
FROM scored JOIN ($ranking) USING (part)
GROUP BY part
