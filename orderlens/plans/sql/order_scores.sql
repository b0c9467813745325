SELECT row_no, order_id, is_low_rating, total_order_value, model_version,
       sum(leaf) AS margin, 1 / (1 + exp(-margin)) AS p
FROM $order_leaves
GROUP BY 1, 2, 3, 4, 5
