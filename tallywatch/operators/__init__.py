"""Reusable DataFrame transformations, independent of table names and storage paths."""
