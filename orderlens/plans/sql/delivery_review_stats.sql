SELECT p_value AS p_value_mann_whitney, mean_delivery_days, ci_95_lower, ci_95_upper, COLUMNS('^avg_score')
FROM $whole_sample_statistics
