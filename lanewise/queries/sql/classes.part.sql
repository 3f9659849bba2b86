-- The figures of each class that occurs, per `part` of `scored`, which has label and predicted.
SELECT
    part,
    class,
    count(*) FILTER (label = class) AS support,
    count(*) FILTER (predicted = class) AS predictions,
    count(*) FILTER (label = class AND predicted = class) AS hits,
    coalesce(hits / nullif(predictions, 0), 0) AS "precision",
    coalesce(hits / nullif(support, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM scored, (VALUES (0), (1)) AS both_classes (class)
GROUP BY part, class
HAVING support + predictions > 0
