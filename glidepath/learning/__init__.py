"""Machine learning models. Spark aggregates the training data, and predictions are column expressions."""
