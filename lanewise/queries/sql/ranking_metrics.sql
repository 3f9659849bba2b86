WITH scored AS (SELECT {'run_id': run_id, 'split_name': split_name} AS part, * FROM holdout_scores)
SELECT part.run_id, part.split_name, * EXCLUDE (part) FROM ($ranking)
