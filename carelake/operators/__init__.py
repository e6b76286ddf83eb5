"""Reusable DataFrame operators: validation, deduplication, statistics, graphs."""
