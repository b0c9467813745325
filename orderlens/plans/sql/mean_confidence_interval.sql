SELECT row_count, mean_delivery_days, standard_error, ci_95_lower, ci_95_upper FROM $whole_sample_statistics
