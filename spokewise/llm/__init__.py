"""Operators and queries that prepare text, conversations and vectors for training language models."""
