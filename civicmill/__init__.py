"""Data quality and analytics for a city's service requests and tax lots, built on Spark."""

__version__ = "0.1.0"
