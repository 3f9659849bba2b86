SELECT * FROM shipped_lines JOIN economic_features USING (line_id) JOIN profit_label USING (line_id)
