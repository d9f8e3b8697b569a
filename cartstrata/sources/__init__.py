"""Readers and writers for CSV exports, the warehouse, databases and scratch space."""
