-- The mean delivery time and its 95% interval for each "part" of a table "sampled".
SELECT part, row_count, mean_delivery_days, standard_error,
       mean_delivery_days - standard_error * $t_quantile AS ci_95_lower,
       mean_delivery_days + standard_error * $t_quantile AS ci_95_upper
FROM (
    SELECT part, count(*) AS row_count, nullif(count(*) - 1, 0) AS degrees,
           avg(actual_delivery_days) AS mean_delivery_days,
           stddev_samp(actual_delivery_days) / sqrt(count(*)) AS standard_error
    FROM sampled WHERE actual_delivery_days IS NOT NULL GROUP BY part)
