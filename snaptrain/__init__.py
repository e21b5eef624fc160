"""Versioned training data and model retraining as Spark jobs."""
