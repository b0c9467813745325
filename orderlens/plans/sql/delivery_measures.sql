-- Cleans the rows of a table "given", which holds orders and their as_of time.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchase_time,
       order_delivered_customer_date AS delivered_to_customer_time,
       order_estimated_delivery_date AS estimated_delivery_time,
       (epoch_us(delivered_to_customer_time) - epoch_us(purchase_time)) // 86400000000 AS actual_delivery_days,
       ((delivered_to_customer_time > estimated_delivery_time
         OR delivered_to_customer_time IS NULL AND estimated_delivery_time < as_of) IS TRUE)::INT AS is_delayed,
       (epoch_us(delivered_to_customer_time) - epoch_us(estimated_delivery_time)) // 86400000000 AS delivery_diff_days
FROM given
WHERE order_status = 'delivered'
