"""Machine learning models trained on the price history using Spark's built-in estimators and aggregates."""
