WITH test AS (
    SELECT figures.* EXCLUDE (row_count), roc_auc, average_precision
    FROM classification_metrics AS figures
    JOIN ranking_metrics AS areas ON areas.run_id = figures.run_id AND split_name = 'test'
),
folds AS (SELECT * EXCLUDE (fold_count) FROM fold_summary SEMI JOIN test USING (run_id)),
entries AS (SELECT * REPLACE (support::DOUBLE AS support) FROM classification_report)
SELECT run_id, 'test' AS section, metric, value
FROM test UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_id))))
UNION ALL
SELECT run_id, 'baseline', metric, value
FROM naive_baseline UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_id))))
UNION ALL
SELECT run_id, 'cv', metric, value
FROM folds UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (run_id))))
UNION ALL
SELECT run_id, entry, metric, value
FROM entries UNPIVOT (value FOR metric IN ("precision", recall, f1, support))
WHERE entry <> 'accuracy'
