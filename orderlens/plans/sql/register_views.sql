SELECT 'customers' AS view_name, count(*) AS row_count, 5 AS column_count FROM shop_customers
UNION ALL SELECT 'orders', count(*), 8 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'order_reviews', count(*), 7 FROM order_reviews
UNION ALL SELECT 'products', count(*), 9 FROM products
UNION ALL SELECT 'translation', count(*), 2 FROM category_translation
UNION ALL SELECT 'v_cleaned_products', count(*), 9 FROM $clean_products
UNION ALL SELECT 'v_cleaned_orders', count(*), 9 FROM $clean_orders
