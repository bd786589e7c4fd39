"""Readers for the input tables, the four raw feeds and SQL databases."""
