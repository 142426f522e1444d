"""Readers of landed and stored tables, the versioned store and file sinks."""
