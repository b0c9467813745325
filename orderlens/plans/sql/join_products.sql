SELECT order_id, review_score, product_id, product_weight_g, product_photos_qty, product_description_length
FROM $order_line_facts
