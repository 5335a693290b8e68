"""Structured Streaming consumers of the message feed."""
