SELECT least(floor(10 * p), 9)::INT AS bin_no, count(*) AS row_count, sum(is_low_rating)::BIGINT AS low_ratings,
       avg(is_low_rating) AS observed_share, avg(p) AS mean_probability, avg(pow(p - is_low_rating, 2)) AS brier_score
FROM $served_scores
GROUP BY bin_no
