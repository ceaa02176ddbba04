"""Readers and validation for input tables, delivered files and large CSV extracts."""
