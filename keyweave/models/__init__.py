"""Model training and prediction on Spark."""
