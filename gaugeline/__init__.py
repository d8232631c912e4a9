"""Spark jobs for e-commerce events, road traffic monitoring and HVAC fleet telemetry."""

__version__ = "0.2.0"
