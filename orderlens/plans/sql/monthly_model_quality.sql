WITH months AS (SELECT order_id, date_trunc('month', min(purchase_time))::DATE AS part FROM $clean_orders GROUP BY 1),
compared AS MATERIALIZED (
    SELECT part, is_low_rating = 1 AS is_first, p AS value FROM $served_scores JOIN months USING (order_id))
SELECT part AS purchase_month, count(*) AS row_count, avg(is_first::INT) AS low_rating_share,
       avg((value >= 0.5)::INT) AS high_risk_share, avg(value) AS mean_probability, any_value(auc) AS roc_auc
FROM compared JOIN $rank_test USING (part)
GROUP BY part
