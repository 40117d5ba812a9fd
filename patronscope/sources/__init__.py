"""Readers for the input tables and for raw uploaded CSV files."""
