SELECT order_id, estimated_delivery_time, delivered_to_customer_time, is_delayed FROM $clean_orders
