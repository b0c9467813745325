SELECT delivery_diff_days, is_delayed, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_ratings,
       low_ratings / review_count AS low_rating_share, avg(review_score) AS avg_score
FROM $review_sample
WHERE delivery_diff_days IS NOT NULL
GROUP BY delivery_diff_days, is_delayed
