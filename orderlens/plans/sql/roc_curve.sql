SELECT DISTINCT dense_rank() OVER downward AS point_no, p AS threshold,
       (sum(is_low_rating) OVER downward)::BIGINT AS true_positives,
       (sum(1 - is_low_rating) OVER downward)::BIGINT AS false_positives,
       true_positives / nullif(sum(is_low_rating) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - is_low_rating) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_value
FROM $served_scores
WINDOW downward AS (ORDER BY margin DESC)
