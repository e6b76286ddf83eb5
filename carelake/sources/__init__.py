"""Readers and writers: raw tables, landed CSV files and stored layers."""
