WITH staged AS (
    SELECT DISTINCT row_no, tree_no, is_low_rating,
           1 / (1 + exp(-sum(leaf) OVER (PARTITION BY row_no ORDER BY tree_no))) AS p
    FROM $order_leaves WHERE model_version = 3)
SELECT tree_no, avg(-ln(if(is_low_rating = 1, p, 1 - p))) AS log_loss, count(*) FILTER (p >= 0.5) AS high_risk_count,
       row_number() OVER (ORDER BY log_loss, tree_no) = 1 AS is_best
FROM staged
GROUP BY tree_no
