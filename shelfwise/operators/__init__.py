"""Reusable DataFrame operators: keyed picks, checked joins, skew-safe numbering."""
