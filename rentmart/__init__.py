"""A Spark warehouse and analytics library for a vehicle-rental marketplace."""

__version__ = "0.1.0"
