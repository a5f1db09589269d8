"""Structured Streaming jobs over the order-update feed."""
