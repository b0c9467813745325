SELECT request_id, received_at, error, x, model_version,
       if(error IS NULL, 1 / (1 + exp(-sum($reached_leaf))), NULL) AS p
FROM $checked_requests, model_trees
GROUP BY 1, 2, 3, 4, 5
