SELECT shipping_mode AS mode, $multiplier AS multiplier, $service_rank AS speed
FROM unnest(['Same Day', 'First Class', 'Second Class', 'Standard Class']) AS modes (shipping_mode)
