"""Queries that build training data and train models."""
