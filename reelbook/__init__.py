"""Reelbook: ingestion, labelling and reporting for a movie catalogue with Apache Spark."""

__version__ = "0.1.0"
