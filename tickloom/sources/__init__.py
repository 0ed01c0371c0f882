"""Readers and writers for the market tables."""
