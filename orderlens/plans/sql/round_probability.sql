SELECT *, round(probability, 4) AS churn_probability FROM $predict_probability
