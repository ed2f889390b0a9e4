"""Spark ML models. Each trains on historical data only and stores its evaluation metrics for the later period."""
