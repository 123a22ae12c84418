"""Reusable DataFrame operators: lookups, aggregations, windows and stacking."""
