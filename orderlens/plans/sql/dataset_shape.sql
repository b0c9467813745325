SELECT count(*) AS row_count, 11 AS column_count FROM $order_features
