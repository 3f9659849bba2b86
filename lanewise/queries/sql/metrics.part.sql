-- The classification metrics per `part` of `scored`, which has label, probability and predicted.
SELECT
    part, row_count, accuracy, balanced_accuracy, mcc,
    (accuracy - chance) / nullif(1 - chance, 0) AS cohen_kappa,
    macro_f1, brier_score
FROM (
    SELECT
        part,
        count(*) AS row_count,
        avg((label = predicted)::INT) AS accuracy,
        if(var_pop(label) * var_pop(predicted) = 0, 0, corr(label, predicted)) AS mcc,
        avg(pow(probability - label, 2)) AS brier_score
    FROM scored
    GROUP BY part
)
JOIN (
    SELECT
        part,
        avg(recall) FILTER (support > 0) AS balanced_accuracy,
        avg(f1) AS macro_f1,
        sum(support * predictions) / pow(sum(support), 2) AS chance
    FROM ($classes)
    GROUP BY part
) USING (part)
