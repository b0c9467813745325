SELECT product_id,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category,
       ifnull(COLUMNS('(.*)_lenght'), 0) AS "\1_length",
       ifnull(COLUMNS('_(qty|g|cm)$'), 0)
FROM products LEFT JOIN category_translation USING (product_category_name)
