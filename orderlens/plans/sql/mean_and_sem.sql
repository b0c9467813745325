SELECT row_count, mean_delivery_days, standard_error FROM $whole_sample_statistics
