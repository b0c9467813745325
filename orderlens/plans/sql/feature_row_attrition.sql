WITH fates AS (
    SELECT DISTINCT order_id, CASE
        WHEN (order_id IN (SELECT order_id FROM $clean_orders)) IS NOT TRUE THEN 1
        WHEN (order_id IN (SELECT order_id FROM order_reviews)) IS NOT TRUE THEN 2
        WHEN (order_id IN (SELECT order_id FROM order_items)) IS NOT TRUE THEN 3
        WHEN (order_id IN (SELECT order_id FROM order_items JOIN products USING (product_id))) IS NOT TRUE THEN 4
        WHEN (order_id IN (SELECT order_id FROM $order_features)) IS NOT TRUE THEN 5
        ELSE 6 END AS step_no
    FROM shop_orders WHERE order_id IS NOT NULL),
steps(step_no, outcome) AS (VALUES
    (1, 'not_delivered'), (2, 'no_review'), (3, 'no_lines'), (4, 'no_known_product'), (5, 'incomplete'), (6, 'kept'))
SELECT step_no, outcome, count(order_id) AS order_count,
       count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS order_share
FROM steps LEFT JOIN fates USING (step_no)
GROUP BY step_no, outcome
