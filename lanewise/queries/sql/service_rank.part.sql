CASE shipping_mode
    WHEN 'Same Day' THEN 0 WHEN 'First Class' THEN 1 WHEN 'Second Class' THEN 2 ELSE 3
END
