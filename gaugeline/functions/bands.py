"""Severity levels, colour bands and label encodings for dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Keys are the inclusive lower bound of each band.
SEVERITY_THRESHOLDS = {0.4: "WARNING", 0.7: "CRITICAL"}
TRAVEL_MINUTES_THRESHOLDS = {25: "yellow", 35: "red"}
CONGESTION_THRESHOLDS = {25: "yellow", 50: "red"}


def band(value: Column, base_label: str, thresholds: Mapping[float, str]) -> Column:
    """Return the label of the highest threshold ``value`` meets, or ``base_label`` if none. Nulls stay null."""
    cases = (
        when(value >= lower_bound, thresholds[lower_bound])
        for lower_bound in sorted(thresholds, reverse=True)
    )
    return coalesce(*cases, when(value.isNotNull(), base_label))


def severity(score: Column) -> Column:
    """Map a risk score to OK, WARNING or CRITICAL. A null score maps to OK."""
    return coalesce(band(score, "OK", SEVERITY_THRESHOLDS), lit("OK"))


def encode_label(label: Column, codes: Mapping[str, object], default: object) -> Column:
    """Map a label to its code by exact match, returning ``default`` for unknown or null labels."""
    return coalesce(
        *(when(label == name, code) for name, code in codes.items()), lit(default)
    )
