"""Queries that evaluate the quality of the stored scores and alarms."""
