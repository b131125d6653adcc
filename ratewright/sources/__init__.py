"""Readers and writers for source tables, CSV files, output tables and saved models."""
