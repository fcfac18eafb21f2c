"""Data preparation, training, scoring, evaluation and explainability for gradient-boosted trees."""
