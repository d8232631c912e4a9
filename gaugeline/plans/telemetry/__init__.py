"""Queries for the telemetry pipeline, from device posts to scored readings."""
