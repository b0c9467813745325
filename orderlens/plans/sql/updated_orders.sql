WITH winners AS (
    SELECT order_id, customer_id, order_status, times[1] AS order_purchase_timestamp,
           times[2] AS order_delivered_customer_date, times[3] AS order_estimated_delivery_date, update_id
    FROM $checked_updates WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT * EXCLUDE (order_approved_at, order_delivered_carrier_date), NULL
FROM shop_orders ANTI JOIN winners USING (order_id)
