"""Structured Streaming jobs over the log topics and the collector's uploads."""
