WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY margin DESC) - 1) // count(*) OVER ())::INT AS decile,
           nullif(avg(is_low_rating) OVER (), 0) AS base_rate, nullif(sum(is_low_rating) OVER (), 0) AS all_low
    FROM $served_scores)
SELECT decile, count(*) AS row_count, sum(is_low_rating)::BIGINT AS low_ratings, sum(total_order_value) AS order_value,
       min(p) AS min_probability, avg(is_low_rating) / base_rate AS lift,
       sum(sum(is_low_rating)) OVER (ORDER BY decile) / all_low AS cumulative_capture
FROM placed
GROUP BY decile, base_rate, all_low
