WITH cases AS (
    SELECT DISTINCT customer_unique_id AS buyer, order_id, purchase_time, is_delayed, review_score
    FROM $review_sample JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND purchase_time IS NOT NULL),
followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shop_orders later JOIN shop_customers USING (customer_id)
        WHERE customer_unique_id = buyer AND later.order_id <> cases.order_id
          AND order_purchase_timestamp > purchase_time) AS returned
    FROM cases)
SELECT review_score, is_delayed, count(*) AS case_count, count(*) FILTER (returned) AS returned_count,
       returned_count / case_count AS return_rate
FROM followed
GROUP BY review_score, is_delayed
