WITH listed AS (
    SELECT ifnull(product_category_name, 'unknown') AS category_name,
           product_weight_g IS NULL OR product_photos_qty IS NULL OR product_description_lenght IS NULL AS incomplete,
           (SELECT count(*) FROM order_items WHERE order_items.product_id = products.product_id) AS sold
    FROM products)
SELECT category_name,
       (SELECT count(DISTINCT product_category_name_english) FROM category_translation
        WHERE product_category_name = category_name) AS translation_count,
       count(*) AS product_rows, count(*) FILTER (incomplete) AS incomplete_product_rows,
       sum(sold)::BIGINT AS sold_lines, sum(if(incomplete, sold, 0))::BIGINT AS incomplete_sold_lines
FROM listed
GROUP BY category_name
