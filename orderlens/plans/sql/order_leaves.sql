SELECT row_no, order_id, is_low_rating, total_order_value, model_version, tree_no, $reached_leaf AS leaf
FROM (SELECT *, row_number() OVER () AS row_no, $feature_vector AS x FROM $order_features), model_trees
