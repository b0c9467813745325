WITH compared AS (SELECT feature AS part, is_low_rating = 1 AS is_first, value FROM $feature_values)
SELECT part AS feature, ifnull(a, 0) AS n_low, ifnull(b, 0) AS n_other, ifnull(u_statistic, 0) AS u_statistic,
       auc AS feature_auc, z_score, p_value
FROM (SELECT unnest($feature_names) AS part) LEFT JOIN $rank_test USING (part)
