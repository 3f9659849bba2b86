list_aggregate(list_transform([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288]
    || range(8192, 8203), lambda point: chr(point::INT)), 'string_agg', '')
