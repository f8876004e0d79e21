"""Structured Streaming versions of landing and curation."""
