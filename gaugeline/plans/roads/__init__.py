"""Queries on road traffic and commutes."""
