"""Structured Streaming jobs: score arriving rows once, keep the feature table current."""
