"""Fitting the frequency and severity models."""
