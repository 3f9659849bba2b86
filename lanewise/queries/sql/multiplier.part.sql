CASE shipping_mode
    WHEN 'Same Day' THEN 3e0 WHEN 'First Class' THEN 2e0 WHEN 'Second Class' THEN 1.2e0 ELSE 1e0
END
