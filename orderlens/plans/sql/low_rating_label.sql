SELECT review_id, order_id, review_score, ((review_score <= 2) IS TRUE)::INT AS is_low_rating FROM order_reviews
