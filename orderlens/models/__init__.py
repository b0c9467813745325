"""Training, persistence, scoring, evaluation and explainability for the low-rating classifier."""
