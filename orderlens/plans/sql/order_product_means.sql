SELECT order_id, review_score, COLUMNS('_days$'), is_delayed, COLUMNS('^avg_') FROM $feature_groups
