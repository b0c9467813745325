WITH texts AS (
    SELECT DISTINCT *, [nullif(trim(text, ' '), '') FOR text IN
        [order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date]] AS given
    FROM order_updates),
parsed AS (
    SELECT *, [if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text >= '0001',
                  try_cast(text AS TIMESTAMP), NULL) FOR text IN given] AS times
    FROM texts)
SELECT *, nullif(concat_ws(',',
    if(order_id IS NULL, 'order_id', NULL),
    if(given[1] IS NOT NULL AND times[1] IS NULL, 'order_purchase_timestamp', NULL),
    if(given[2] IS NOT NULL AND times[2] IS NULL, 'order_delivered_customer_date', NULL),
    if(given[3] IS NOT NULL AND times[3] IS NULL, 'order_estimated_delivery_date', NULL)), '') AS error
FROM parsed
