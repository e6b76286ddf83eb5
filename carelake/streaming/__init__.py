"""Structured Streaming jobs: landed files into bronze, extract runs into silver, running marts."""
