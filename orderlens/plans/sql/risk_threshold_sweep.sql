SELECT range::INT AS threshold_percent,
       count(p) FILTER (p >= range / 100 AND is_low_rating = 1) AS true_positives,
       count(p) FILTER (p >= range / 100 AND is_low_rating = 0) AS false_positives,
       count(p) FILTER (p < range / 100 AND is_low_rating = 1) AS false_negatives,
       count(p) FILTER (p < range / 100 AND is_low_rating = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_value,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_value,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1_score
FROM range(101) LEFT JOIN $served_scores ON true
GROUP BY range
