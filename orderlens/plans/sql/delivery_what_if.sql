-- Each scenario gets copies of all orders, lines and reviews, under order ids that begin with its two numbers.
WITH scenarios AS (
    SELECT *, days_faster || '' || days_promised_later AS tag
    FROM (VALUES (0), (1), (3), (7)) faster(days_faster), (VALUES (0), (3), (7)) later(days_promised_later)),
changed_orders AS (
    SELECT shop_orders.* REPLACE (
        tag || order_id AS order_id,
        CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
             THEN greatest(order_delivered_customer_date - to_days(days_faster), order_purchase_timestamp)
             ELSE order_delivered_customer_date END AS order_delivered_customer_date,
        order_estimated_delivery_date + to_days(days_promised_later) AS order_estimated_delivery_date)
    FROM shop_orders, scenarios),
tagged_items AS (SELECT order_items.* REPLACE (tag || order_id AS order_id) FROM order_items, scenarios),
tagged_reviews AS (SELECT order_reviews.* REPLACE (tag || order_id AS order_id) FROM order_reviews, scenarios),
described AS (
    WITH shop_orders AS (FROM changed_orders), order_items AS (FROM tagged_items),
         order_reviews AS (FROM tagged_reviews)
    SELECT order_id[:2] AS tag, is_delayed, row_number() OVER () AS row_no, $feature_vector AS x FROM $order_features),
scored AS (
    SELECT tag, is_delayed, 1 / (1 + exp(-sum($reached_leaf))) AS p
    FROM described JOIN model_trees ON model_version = 3 GROUP BY row_no, tag, is_delayed)
SELECT days_faster, days_promised_later, count(p) AS row_count, count(*) FILTER (is_delayed = 1) AS delayed_rows,
       count(*) FILTER (p >= 0.5) AS high_risk_rows, ifnull(sum(p), 0) AS expected_low_ratings,
       expected_low_ratings / (SELECT sum(p) FROM scored WHERE tag = '00') AS risk_ratio
FROM scenarios LEFT JOIN scored USING (tag)
GROUP BY 1, 2
