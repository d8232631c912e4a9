"""Queries for the fleet dashboard and the maintenance of its tables."""
