"""Sinks: compressed CSV export and the published tables."""
