SELECT *, probability >= 0.5 AS is_high_risk FROM $predict_probability
