"""Structured Streaming jobs: continuous landing and incremental bronze and report."""
