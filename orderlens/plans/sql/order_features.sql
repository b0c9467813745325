SELECT order_id, ((review_score <= 2) IS TRUE)::INT AS is_low_rating, * EXCLUDE (order_id, review_score)
FROM $drop_incomplete
