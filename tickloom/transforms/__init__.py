"""Cleaning and enrichment of the four extracts: bars, quotes, headlines and holdings.

Transforms never read the system clock. The run timestamp is passed in as ``as_of``, so retries and
backfills are deterministic.
"""
