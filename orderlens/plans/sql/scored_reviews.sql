SELECT * FROM $join_reviews WHERE review_score IS NOT NULL
