"""Readers for the archive, the message feed, listing pages and parameter tables."""
