SELECT * FROM $order_scores WHERE model_version = 3
