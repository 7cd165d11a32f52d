"""Endurance-training analytics on Apache Spark: ingest, weekly reports and performance models."""

__version__ = "0.1.0"
