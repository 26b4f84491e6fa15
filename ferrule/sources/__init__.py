"""Readers and writers for the raw inputs and the fitted model tables."""
