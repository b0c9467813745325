-- Tests each "part" of a table "compared": do the rows marked is_first have the greater values?
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY part, value) AS ties,
           rank() OVER (PARTITION BY part ORDER BY value) + (ties - 1) / 2 AS midrank
    FROM compared),
sums AS (
    SELECT part, count(*) FILTER (is_first) AS a, count(*) FILTER (NOT is_first) AS b, count(*)::DOUBLE AS n,
           avg(value) FILTER (is_first) AS first_mean, avg(value) FILTER (NOT is_first) AS second_mean,
           ifnull(sum(midrank) FILTER (is_first), 0) - a * (a + 1) / 2 AS u_statistic,
           sum(ties * ties - 1) AS tie_term, min(value) < max(value) AS varies
    FROM ranked GROUP BY part),
scores AS (
    SELECT *, CASE WHEN a > 0 AND b > 0 AND varies
                   THEN (u_statistic - a * b / 2 - 0.5) / sqrt(a * b / 12 * (n + 1 - tie_term / (n * (n - 1))))
              END AS z_score
    FROM sums)
SELECT *, u_statistic / nullif(a * b, 0) AS auc, $normal_tail AS p_value FROM scores
