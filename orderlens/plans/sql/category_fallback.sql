SELECT *, coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category
FROM $join_translation
