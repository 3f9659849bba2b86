WITH scored AS (
    SELECT
        run_id AS part,
        label,
        avg(label) OVER (PARTITION BY run_id) AS probability,
        (avg(label) OVER (PARTITION BY run_id) >= 0.5)::INT AS predicted
    FROM holdout_scores
    WHERE split_name = 'test'
)
SELECT
    part AS run_id, positives / row_count AS prevalence, accuracy, balanced_accuracy, roc_auc,
    average_precision, mcc, cohen_kappa, brier_score, macro_f1
FROM ($metrics) JOIN ($ranking) USING (part)
