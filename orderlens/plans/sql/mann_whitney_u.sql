SELECT n_on_time, n_delayed, u_statistic, z_score, p_value FROM $whole_sample_statistics
