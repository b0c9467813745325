SELECT order_id, if(is_delayed = 1, 'delayed', 'on_time') AS cohort, review_score FROM $scored_reviews
