SELECT review_score, count(*) FILTER (is_delayed = 0) AS n_on_time, count(*) FILTER (is_delayed = 1) AS n_delayed,
       avg(place) AS midrank
FROM (SELECT *, row_number() OVER (ORDER BY review_score) AS place FROM $review_sample)
GROUP BY review_score
