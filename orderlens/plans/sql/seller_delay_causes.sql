WITH cases AS (
    SELECT seller_id, order_id, max(shipping_limit_date) AS deadline
    FROM order_items WHERE seller_id IS NOT NULL AND order_id IN (SELECT order_id FROM $clean_orders) GROUP BY 1, 2),
judged AS (
    SELECT seller_id,
           EXISTS (FROM $clean_orders own WHERE own.order_id = cases.order_id AND is_delayed = 1) AS delayed,
           EXISTS (FROM order_reviews own WHERE own.order_id = cases.order_id AND review_score <= 2) AS low,
           deadline < (SELECT min(order_delivered_carrier_date) FROM shop_orders own
                       WHERE own.order_id = cases.order_id AND order_status = 'delivered') AS late
    FROM cases)
SELECT seller_id, count(*) AS order_count, count(*) FILTER (late) AS late_handovers,
       count(*) FILTER (delayed) AS delayed_orders, count(*) FILTER (delayed AND late) AS delayed_at_seller,
       count(*) FILTER (delayed AND NOT late) AS delayed_in_transit,
       count(*) FILTER (delayed AND late IS NULL) AS delayed_unknown,
       count(*) FILTER (delayed AND low) AS delayed_low_rated
FROM judged
GROUP BY 1
