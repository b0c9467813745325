WITH scores AS MATERIALIZED (SELECT * FROM $request_scores WHERE error IS NULL)
SELECT now.request_id, now.model_version, round(now.p, 4) AS churn_probability, now.p >= 0.5 AS is_high_risk,
       round(earlier.p, 4) AS previous_probability, earlier.p >= 0.5 AS was_high_risk,
       is_high_risk AND was_high_risk IS NOT TRUE AS needs_offer
FROM scores now LEFT JOIN scores earlier
  ON earlier.request_id = now.request_id AND earlier.model_version = 2 AND earlier.received_at < TIMESTAMP '2018-06-08'
WHERE now.model_version = 3
