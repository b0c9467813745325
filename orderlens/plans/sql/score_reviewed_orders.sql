SELECT order_id, is_low_rating, margin, p AS probability, p >= 0.5 AS is_high_risk FROM $served_scores
