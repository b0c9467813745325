SELECT order_id, review_score, actual_delivery_days, delivery_diff_days, is_delayed, count(*) AS items_count,
       sum(price)::DOUBLE AS total_order_value, sum(freight_value)::DOUBLE AS total_freight_value,
       sum(product_weight_g) / items_count AS avg_product_weight,
       sum(product_photos_qty) / items_count AS avg_photos_qty,
       sum(product_description_length) / items_count AS avg_description_length
FROM $order_line_facts
GROUP BY 1, 2, 3, 4, 5
