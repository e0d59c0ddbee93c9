"""Streaming jobs over the feed."""
