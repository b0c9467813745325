WITH sampled AS (SELECT *, date_trunc('month', purchase_time)::DATE AS part FROM $review_sample WHERE part IS NOT NULL)
SELECT part AS purchase_month, n_on_time, n_delayed, n_delayed / (n_on_time + n_delayed) AS delayed_share,
       p_value AS p_value_mann_whitney, mean_delivery_days, ci_95_lower, ci_95_upper, COLUMNS('^avg_score')
FROM $delay_test LEFT JOIN $mean_interval USING (part)
