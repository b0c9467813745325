WITH waiting AS (SELECT DISTINCT order_id, 5 AS review_score FROM shop_orders ANTI JOIN order_reviews USING (order_id)),
described AS (WITH order_reviews AS (SELECT * FROM waiting) SELECT * EXCLUDE is_low_rating FROM $order_features),
scored AS (
    SELECT orders.* EXCLUDE x, 1 / (1 + exp(-sum($reached_leaf))) AS p
    FROM (SELECT *, $feature_vector AS x FROM described) orders JOIN model_trees ON model_version = 3
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
SELECT * EXCLUDE p, round(p, 4) AS churn_probability, p >= 0.5 AS is_high_risk FROM scored
