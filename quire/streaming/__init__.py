"""Structured Streaming versions of the bronze loads and sales feeds."""
