SELECT n_on_time, n_delayed, avg_score_on_time, avg_score_delayed FROM $whole_sample_statistics
