"""Fraud analytics for metered billing data on Apache Spark."""

__version__ = "0.1.0"
