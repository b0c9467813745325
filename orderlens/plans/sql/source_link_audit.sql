WITH links(from_table, to_table, link) AS (VALUES
    ('order_items', 'shop_orders', 'order'), ('shop_orders', 'order_items', 'order'),
    ('order_reviews', 'shop_orders', 'order'), ('shop_orders', 'order_reviews', 'order'),
    ('order_items', 'products', 'product'), ('products', 'category_translation', 'category'),
    ('shop_orders', 'shop_customers', 'customer')),
ends(name, link, key) AS (
    SELECT 'shop_orders', 'order', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'category_translation', 'category', product_category_name FROM category_translation
    UNION ALL SELECT 'shop_orders', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'customer', customer_id FROM shop_customers),
matched AS (
    SELECT from_table, to_table, near.name, near.key,
           (SELECT count(*) FROM ends far
            WHERE far.name = to_table AND far.link = links.link AND far.key = near.key) AS n
    FROM links LEFT JOIN ends near ON near.name = from_table AND near.link = links.link)
SELECT from_table, to_table, count(name) AS row_count, count(name) - count(key) AS null_key_rows,
       count(key) FILTER (n = 0) AS unmatched_rows, count(key) FILTER (n = 1) AS single_match_rows,
       count(key) FILTER (n > 1) AS multi_match_rows, sum(n)::BIGINT AS pair_count
FROM matched
GROUP BY from_table, to_table
