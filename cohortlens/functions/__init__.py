"""Scalar column expressions and row filters of the reports."""
