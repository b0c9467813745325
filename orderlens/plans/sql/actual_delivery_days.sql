SELECT order_id, purchase_time, delivered_to_customer_time, actual_delivery_days FROM $clean_orders
