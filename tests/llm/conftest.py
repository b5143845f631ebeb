"""Hypothesis settings for the property-based tests."""

from hypothesis import settings

# Generate deterministic examples, and disable the deadline because Spark may be using all cores.
settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")
