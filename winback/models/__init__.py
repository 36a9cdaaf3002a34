"""Churn, lifetime-value and uplift models on Spark ML, with preprocessing and evaluation metrics."""
