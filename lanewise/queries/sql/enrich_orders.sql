WITH economics AS (SELECT * FROM economic_features)
SELECT * FROM ($training_table)
