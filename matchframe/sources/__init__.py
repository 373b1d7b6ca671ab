"""Readers and writers for input tables, results CSV files, JSON documents and stored tables."""
