"""Tickloom: a PySpark market data warehouse with dashboard tables and analytics."""

__version__ = "0.1.0"
