"""Structured Streaming versions of the counts and the purchase lookup."""
