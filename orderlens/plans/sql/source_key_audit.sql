WITH keyed AS (
    SELECT 'shop_orders' AS source_table, order_id AS key, to_json(t) AS whole FROM shop_orders t
    UNION ALL SELECT 'order_reviews', order_id, to_json(t) FROM order_reviews t
    UNION ALL SELECT 'order_items', order_id || '/' || order_item_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM products t
    UNION ALL SELECT 'category_translation', product_category_name, to_json(t) FROM category_translation t
    UNION ALL SELECT 'shop_customers', customer_id, to_json(t) FROM shop_customers t),
keys AS (
    SELECT source_table, key, count(*) AS size, count(DISTINCT whole) AS forms FROM keyed GROUP BY ALL
    UNION ALL
    SELECT unnest(['shop_orders', 'order_reviews', 'order_items', 'products', 'category_translation',
                   'shop_customers']),
           NULL, 0, 0)
SELECT source_table, sum(size)::BIGINT AS row_count, (sum(size) FILTER (key IS NULL))::BIGINT AS null_key_rows,
       count(key) AS distinct_keys, count(key) FILTER (size > 1) AS repeated_keys,
       count(key) FILTER (forms > 1) AS conflicting_keys, max(if(key IS NULL, 0, size)) AS max_rows_per_key,
       sum(size - forms)::BIGINT AS surplus_copies
FROM keys
GROUP BY source_table
