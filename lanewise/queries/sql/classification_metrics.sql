WITH scored AS (SELECT * FROM test_predictions)
SELECT run_id, row_count, threshold, figures.* EXCLUDE (part, row_count)
FROM ($metrics) AS figures JOIN best_threshold ON run_id = part
