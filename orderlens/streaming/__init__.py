"""Structured Streaming jobs over the order-line feed."""
