"""Validating and pricing quote requests."""
