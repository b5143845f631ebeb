"""Readers for landing tables, API responses, news pages, CSV files and the holdings database."""
