SELECT product_id, product_category_name, product_category_name_english
FROM products LEFT JOIN category_translation USING (product_category_name)
