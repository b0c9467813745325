SELECT order_id, count(*) AS review_count, count(DISTINCT [review_score]) AS distinct_scores,
       max(alike) AS max_inflation, count(DISTINCT is_low_rating) = 2 AS labels_conflict
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, review_score) AS alike FROM $low_rating_label)
WHERE order_id IN (SELECT order_id FROM $clean_orders)
GROUP BY order_id
HAVING review_count > 1
