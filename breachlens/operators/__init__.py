"""Reusable DataFrame operators: de-duplication, windows, gap filling, screening, metrics."""
