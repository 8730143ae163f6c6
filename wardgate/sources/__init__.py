"""Readers for extracts and incoming files, and writers for results."""
