WITH scores AS MATERIALIZED (
    SELECT request_id, model_version, p FROM $request_scores
    UNION ALL SELECT DISTINCT NULL, model_version, NULL FROM model_trees)
SELECT a.model_version AS old_version, b.model_version AS new_version,
       count(*) FILTER (a.p < 0.5 AND b.p < 0.5) AS stay_low,
       count(*) FILTER (a.p < 0.5 AND b.p >= 0.5) AS become_high,
       count(*) FILTER (a.p >= 0.5 AND b.p < 0.5) AS become_low,
       count(*) FILTER (a.p >= 0.5 AND b.p >= 0.5) AS stay_high,
       avg(abs(a.p - b.p)) AS mean_abs_change, max(abs(a.p - b.p)) AS max_abs_change
FROM scores a JOIN scores b ON a.request_id IS NOT DISTINCT FROM b.request_id AND a.model_version < b.model_version
GROUP BY 1, 2
