"""Fraud signals: bot traffic, booking amount outliers and suspicious accounts."""
