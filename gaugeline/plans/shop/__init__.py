"""Queries on the web shop and its pricing."""
