WITH scored AS (
    SELECT {'run_id': run_id, 'fold': fold} AS part, *, (probability >= 0.5)::INT AS predicted
    FROM holdout_scores
    WHERE split_name = 'cv' AND fold NOT NULL
)
SELECT
    part.run_id,
    count(*)::INT AS fold_count,
    avg(roc_auc) AS roc_auc_mean,
    stddev_pop(roc_auc) AS roc_auc_std,
    avg(accuracy) AS accuracy_mean,
    stddev_pop(accuracy) AS accuracy_std,
    avg(macro_f1) AS macro_f1_mean,
    stddev_pop(macro_f1) AS macro_f1_std
FROM ($metrics) JOIN ($ranking) USING (part)
GROUP BY ALL
