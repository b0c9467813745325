SELECT is_low_rating, unnest($feature_names) AS feature, unnest($feature_vector) AS value FROM $order_features
