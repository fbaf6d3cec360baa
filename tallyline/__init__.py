"""Batch and streaming Spark analytics for orders, payment risk and channel ledgers."""

__version__ = "0.1.0"
