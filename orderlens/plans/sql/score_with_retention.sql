SELECT request_id, round(p, 4) AS churn_probability, p >= 0.5 AS is_high_risk,
       CASE WHEN p >= 0.5 THEN 'No text generator is configured.'
            WHEN p < 0.5 THEN 'Low risk: no retention action needed.' END AS retention_strategy,
       if(error IS NULL, 'success', 'error') AS status, error
FROM $request_scores
WHERE model_version = 3
