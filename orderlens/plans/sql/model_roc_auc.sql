WITH compared AS MATERIALIZED (
    SELECT model_version AS part, is_low_rating = 1 AS is_first, p AS value FROM $order_scores),
losses AS (SELECT part, avg(-ln(if(is_first, value, 1 - value))) AS log_loss FROM compared GROUP BY part)
SELECT part AS model_version, ifnull(a + b, 0) AS row_count, ifnull(a, 0) AS low_ratings, auc AS roc_auc, log_loss
FROM (SELECT DISTINCT model_version AS part FROM model_trees)
LEFT JOIN $rank_test USING (part) LEFT JOIN losses USING (part)
