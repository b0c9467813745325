SELECT product_id, ifnull(COLUMNS('(.*)_lenght'), 0) AS "\1_length", ifnull(COLUMNS('_(qty|g|cm)$'), 0) FROM products
