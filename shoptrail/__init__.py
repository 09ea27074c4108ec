"""Clickstream data lake, star schema and user feature store for e-commerce, built on PySpark."""

__version__ = "0.1.0"
