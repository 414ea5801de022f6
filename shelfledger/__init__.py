"""Batch and streaming PySpark pipelines that compute stock levels from inventory events."""

__version__ = "0.1.0"
