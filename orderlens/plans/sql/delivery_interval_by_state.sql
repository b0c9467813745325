WITH states AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers WHERE customer_state IS NOT NULL),
sampled AS (
    SELECT *, ifnull(customer_state, 'unknown') AS part FROM $review_sample LEFT JOIN states USING (customer_id))
SELECT * RENAME (part AS customer_state) FROM $mean_interval
