SELECT request_id, x[1] AS actual_delivery_days, x[2] AS delivery_diff_days, x[3]::BIGINT AS is_delayed,
       x[4]::BIGINT AS items_count, x[5] AS total_order_value, x[6] AS total_freight_value,
       x[7] AS avg_product_weight, x[8] AS avg_photos_qty, x[9] AS avg_description_length, error
FROM $checked_requests
