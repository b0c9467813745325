WITH bought AS (
    SELECT DISTINCT order_id, product_category AS part FROM order_items JOIN $clean_products USING (product_id)),
sampled AS (SELECT * FROM $review_sample JOIN bought USING (order_id))
SELECT * RENAME (part AS product_category) FROM $delay_test
