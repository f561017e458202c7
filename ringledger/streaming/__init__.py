"""Structured Streaming jobs: the XML message archive and its monotonic variant."""
