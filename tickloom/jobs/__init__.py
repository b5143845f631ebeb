"""Batch jobs that write data: extracts, loads, the daily run and incremental merges."""
