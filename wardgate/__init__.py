"""Validate, load, modify and query a set of related tables with Spark."""

__version__ = "0.1.0"
