WITH models AS (SELECT * FROM model_in_use),
inputs AS (SELECT line_id AS row_id, * EXCLUDE (line_id) FROM enrich_orders)
SELECT row_id AS line_id, margin, probability, predicted, label
FROM inputs JOIN ($scores) USING (row_id)
