"""Spark ML models trained on warehouse data, each with an evaluation metric for unseen businesses."""
