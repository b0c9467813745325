SELECT * FROM $feature_groups WHERE COLUMNS(* EXCLUDE review_score) IS NOT NULL
