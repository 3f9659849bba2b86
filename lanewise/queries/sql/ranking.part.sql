-- The areas under the curves per `part` of `scored`, which also has label and probability.
SELECT
    part,
    sum(label)::BIGINT AS positives,
    sum(1 - label)::BIGINT AS negatives,
    (sum(label * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM (
    SELECT
        part,
        label,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank,
        avg(label) OVER (PARTITION BY part ORDER BY probability DESC) AS precision_here
    FROM scored
    WINDOW upwards AS (PARTITION BY part ORDER BY probability)
)
GROUP BY part
