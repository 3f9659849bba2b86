WITH economics AS (SELECT * FROM current_economics)
SELECT * FROM ($training_table)
