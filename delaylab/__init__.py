"""Ingest, validate, report on and model airport delay statistics with Apache Spark."""

__version__ = "0.1.0"
