"""Data quality tests, raw table audits, and quarantine handling."""
