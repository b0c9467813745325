SELECT lines.* EXCLUDE (price, freight_value), product_category, price, freight_value,
       product_weight_g, product_photos_qty, product_description_length
FROM $join_items lines JOIN $clean_products USING (product_id)
