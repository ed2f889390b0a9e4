"""Read raw data and write tables, exports and scratch data."""
