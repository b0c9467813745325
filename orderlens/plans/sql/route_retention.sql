SELECT request_id, probability, retention_strategy
FROM $predict_probability JOIN $score_with_retention USING (request_id)
