SELECT order_id, review_score, COLUMNS('_days$'), is_delayed, items_count FROM $feature_groups
