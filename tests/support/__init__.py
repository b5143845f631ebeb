"""Shared test utilities: synthetic data, pure Python reference queries, and comparison helpers."""
