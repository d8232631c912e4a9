"""Training sets, features, splits, models and their evaluation."""
