"""Ingest delivered CSV lines into the raw tables."""
