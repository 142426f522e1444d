"""Structured Streaming versions of the load: landed files are processed as they arrive."""
