SELECT orders.*, review_id, review_score
FROM $clean_orders orders JOIN order_reviews USING (order_id)
WHERE review_score IS NOT NULL
