"""Model-agnostic DataFrame operators with no clinic-specific logic."""
