"""Structured Streaming jobs over the message log and order lines."""
