WITH risks AS (SELECT order_id, max(p) AS risk FROM $served_scores GROUP BY order_id),
placed AS (
    SELECT DISTINCT order_id, customer_state, customer_unique_id
    FROM $clean_orders JOIN shop_customers USING (customer_id)
    WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL)
SELECT customer_state, customer_unique_id,
       (row_number() OVER (PARTITION BY customer_state ORDER BY max(risk) DESC, customer_unique_id))::INT AS risk_rank,
       max(risk) AS max_probability, count(*) AS order_count, count(*) FILTER (risk >= 0.5) AS high_risk_orders
FROM placed JOIN risks USING (order_id)
GROUP BY customer_state, customer_unique_id
HAVING high_risk_orders > 0
QUALIFY risk_rank <= 20
