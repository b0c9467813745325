SELECT order_id, review_score, actual_delivery_days, delivery_diff_days, is_delayed
FROM $clean_orders JOIN order_reviews USING (order_id)
