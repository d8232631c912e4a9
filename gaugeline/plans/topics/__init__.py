"""Queries on raw broker records."""
