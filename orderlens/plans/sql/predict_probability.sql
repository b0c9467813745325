SELECT request_id, p AS probability FROM $request_scores WHERE model_version = 3 AND error IS NULL
