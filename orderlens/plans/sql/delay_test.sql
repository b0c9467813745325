-- The late-delivery rank test for each "part" of a table "sampled".
WITH compared AS (SELECT part, is_delayed = 0 AS is_first, review_score AS value FROM sampled)
SELECT part, a AS n_on_time, b AS n_delayed, first_mean AS avg_score_on_time, second_mean AS avg_score_delayed,
       u_statistic, z_score, p_value
FROM $rank_test
