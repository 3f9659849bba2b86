SELECT
    model_id,
    row_id,
    threshold,
    base_margin + sum(leaf ORDER BY tree) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (probability >= threshold)::INT AS predicted
FROM ($leaves)
GROUP BY model_id, row_id, threshold, base_margin
