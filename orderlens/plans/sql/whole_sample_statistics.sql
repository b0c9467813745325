WITH sampled AS (SELECT *, 0 AS part FROM $review_sample)
SELECT * REPLACE (ifnull(n_on_time, 0) AS n_on_time, ifnull(n_delayed, 0) AS n_delayed,
                  ifnull(u_statistic, 0) AS u_statistic, ifnull(row_count, 0) AS row_count)
FROM (SELECT 0 AS part) LEFT JOIN $delay_test USING (part) LEFT JOIN $mean_interval USING (part)
