SELECT run_id AS part, label, probability, (probability >= threshold)::INT AS predicted
FROM holdout_scores JOIN best_threshold USING (run_id)
WHERE split_name = 'test'
