SELECT feature, is_low_rating, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS class_share,
       count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value, median(value) AS median_value
FROM $feature_values
GROUP BY feature, is_low_rating
