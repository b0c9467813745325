SELECT order_id, is_low_rating, x[1] AS x0, x[2] AS x1, x[3] AS x2, x[4] AS x3, x[5] AS x4,
       x[6] AS x5, x[7] AS x6, x[8] AS x7, x[9] AS x8
FROM (SELECT *, $feature_vector AS x FROM $order_features)
