-- An expression: the names of the nine features, in model order.
['actual_delivery_days', 'delivery_diff_days', 'is_delayed', 'items_count', 'total_order_value', 'total_freight_value',
 'avg_product_weight', 'avg_photos_qty', 'avg_description_length']
