"""Warehouse loads, marts and message pipelines for Apache Spark."""

__version__ = "0.1.0"
