"""Structured Streaming forms of the trip load."""
