WITH timed AS (
    SELECT order_status, order_purchase_timestamp AS bought, order_delivered_customer_date AS received,
           TIMESTAMP '2018-06-01' AS as_of, date_trunc('month', bought)::DATE AS purchase_month,
           (order_status = 'delivered' AND received BETWEEN bought AND as_of) IS TRUE AS arrived,
           (epoch_us(if(arrived, received, as_of)) - epoch_us(bought)) // 86400000000 AS duration_days
    FROM shop_orders),
counted AS (
    SELECT purchase_month, duration_days,
           (sum(count(*)) OVER (PARTITION BY purchase_month ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (arrived) AS arrivals, count(*) FILTER (NOT arrived) AS pending
    FROM timed
    WHERE bought < as_of AND (arrived OR order_status IN ('created', 'invoiced', 'processing', 'shipped')
                              OR order_status = 'delivered' AND received > as_of)
    GROUP BY 1, 2)
SELECT *, product(1 - arrivals / at_risk) OVER so_far AS undelivered_share,
       if(arrivals < at_risk, undelivered_share, NULL)
       * sqrt(sum(arrivals / nullif(at_risk * (at_risk - arrivals), 0)) OVER so_far) AS standard_error
FROM counted
WINDOW so_far AS (PARTITION BY purchase_month ORDER BY duration_days)
