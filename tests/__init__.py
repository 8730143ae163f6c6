"""Tests for the wardgate library."""
