SELECT update_id, order_id, order_status, times[1] AS purchase_time, times[2] AS delivered_to_customer_time,
       times[3] AS estimated_delivery_time, error
FROM $checked_updates
