"""Operators for preparing text corpora: deduplication, filtering, search, packing and token files."""
