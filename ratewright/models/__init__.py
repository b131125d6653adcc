"""Distributed fitting and column-based scoring of frequency and severity models."""
