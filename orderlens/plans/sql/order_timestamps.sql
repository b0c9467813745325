SELECT order_id, purchase_time, delivered_to_customer_time, estimated_delivery_time FROM $clean_orders
