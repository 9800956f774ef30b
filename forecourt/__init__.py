"""Forecourt: an incremental car-sales warehouse on PySpark."""

__version__ = "0.1.0"
