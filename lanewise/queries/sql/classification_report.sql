WITH scored AS (SELECT * FROM test_predictions),
classes AS ($classes)
SELECT
    part AS run_id,
    if(class = 1, 'profitable', 'loss_making') AS entry,
    "precision", recall, f1, support
FROM classes
UNION ALL
SELECT part, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY part
UNION ALL
SELECT part, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY part
UNION ALL
SELECT
    part, 'weighted_avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY part
