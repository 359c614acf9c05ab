"""Readers for landed and published files."""
