SELECT
    run_id,
    if(macro_f1 > 0, threshold_pct / 100, 0.5) AS threshold,
    macro_f1
FROM (SELECT DISTINCT run_id FROM holdout_scores)
LEFT JOIN threshold_sweep USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 13) DESC, threshold_pct) = 1
