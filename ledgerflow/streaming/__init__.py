"""Structured Streaming consolidation of archives as they land."""
