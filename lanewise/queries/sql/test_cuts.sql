-- Per run, the test rows of each class at or above each distinct score, and above all scores.
WITH cuts AS (
    SELECT
        run_id,
        row_number() OVER downwards AS point,
        probability AS threshold,
        sum(sum(label)) OVER downwards AS positives,
        sum(sum(1 - label)) OVER downwards AS negatives
    FROM holdout_scores
    WHERE split_name = 'test'
    GROUP BY run_id, probability
    WINDOW downwards AS (PARTITION BY run_id ORDER BY probability DESC)
)
SELECT
    *,
    nullif(max(positives) OVER (PARTITION BY run_id), 0) AS all_positives,
    nullif(max(negatives) OVER (PARTITION BY run_id), 0) AS all_negatives
FROM (SELECT * FROM cuts UNION ALL SELECT DISTINCT run_id, 0, NULL::DOUBLE, 0, 0 FROM cuts)
