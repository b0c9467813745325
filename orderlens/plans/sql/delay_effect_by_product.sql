WITH bought AS (SELECT DISTINCT order_id, product_id AS part FROM order_items WHERE product_id IS NOT NULL),
sampled AS (SELECT * FROM $review_sample JOIN bought USING (order_id)),
tests AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS size
    FROM $delay_test WHERE z_score IS NOT NULL)
SELECT part AS product_id, n_on_time, n_delayed, u_statistic, p_value,
       min(size * p_value / place) OVER (ORDER BY place DESC) AS adjusted_p_value
FROM tests
