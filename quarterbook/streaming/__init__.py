"""Incremental versions of the filing indicators, fed by Structured Streaming."""
