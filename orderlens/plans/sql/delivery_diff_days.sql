SELECT order_id, estimated_delivery_time, delivered_to_customer_time, delivery_diff_days FROM $clean_orders
