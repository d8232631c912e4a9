"""Trailing-window aggregations evaluated at regular ticks.

Dashboards and agents run the same query on a schedule. Instead of joining ticks to events, events are first
pre-aggregated to one row per time slot. Each slot is then exploded to the ticks whose windows cover it and summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from gaugeline.functions.clock import (
    MICROSECOND,
    ceil_to,
    floor_to,
    to_micros,
    add_duration,
)

TICKS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Ticks:
    """Timestamps at multiples of ``every`` from ``first`` to ``last``; defaults to the event time range, rounded up."""

    every: timedelta
    first: datetime | None = None
    last: datetime | None = None

    def in_reach(self, events: DataFrame, span: timedelta) -> DataFrame:
        """Filter to events that fall within the trailing ``span`` of at least one tick."""
        if self.first is not None:
            events = events.where(col("created_at") > self.first - span)
        if self.last is not None:
            events = events.where(col("created_at") <= self.last)
        if span < self.every:
            events = events.where(
                ceil_to("created_at", self.every) < add_duration("created_at", span)
            )
        return events

    def between(self, start: Column, end: Column) -> Column:
        """Explode to one row per tick in [start, end)."""
        step_micros = to_micros(self.every)
        first_micros = unix_micros(ceil_to(start, self.every))
        end_micros = unix_micros(end)
        tick_micros = when(
            first_micros < end_micros,
            sequence(first_micros, end_micros - 1, lit(step_micros).cast("bigint")),
        )
        return explode(transform(tick_micros, timestamp_micros))

    def sums(
        self,
        events: DataFrame,
        span: timedelta,
        spans_back: int = 1,
        by: Sequence[str] = (),
        **aggregates: Column,
    ) -> DataFrame:
        """Compute additive aggregates over (tick - span, tick] as partial rows for :meth:`combine`.

        If ``spans_back`` is greater than 1, earlier windows are included and indexed by ``age`` (0 is the current one).
        """
        slot_width = math.gcd(to_micros(self.every), to_micros(span)) * MICROSECOND
        slot = col("slot")
        slots_df = (
            self.in_reach(events, spans_back * span)
            .groupBy(ceil_to("created_at", slot_width).alias("slot"), *by)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        windowed_df = slots_df.withColumn(
            "tick", self.between(slot, add_duration(slot, spans_back * span))
        )
        if spans_back > 1:
            windowed_df = windowed_df.withColumn(
                "age",
                floor((unix_micros("tick") - unix_micros(slot)) / to_micros(span)),
            )
        return windowed_df.drop("slot")

    def aggregate(
        self, events: DataFrame, span: timedelta, **aggregates: Column
    ) -> DataFrame:
        """Like :meth:`sums`, but assign events directly to ticks for non-additive aggregates such as distinct counts."""
        tick = self.between(col("created_at"), add_duration("created_at", span))
        if span <= self.every:
            tick = ceil_to("created_at", self.every)
        windowed_df = self.in_reach(events, span).withColumn("tick", tick)
        return windowed_df.groupBy("tick").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def combine(self, events: DataFrame, *partials: DataFrame) -> DataFrame:
        """Sum every column of the partials into one row per tick. Ticks without data are kept, with null values."""
        union_df = self._all(events).withColumn("_due", lit(1))
        for partial_df in partials:
            union_df = union_df.unionByName(partial_df, allowMissingColumns=True)
        totals_df = union_df.groupBy("tick").agg(
            *(F.sum(name).alias(name) for name in union_df.columns if name != "tick")
        )
        return totals_df.where(col("_due").isNotNull()).drop("_due")

    def _all(self, events: DataFrame) -> DataFrame:
        first = F.min("created_at") if self.first is None else lit(self.first)
        last = (
            ceil_to(F.max("created_at"), self.every)
            if self.last is None
            else floor_to(lit(self.last), self.every)
        )
        source_df = events.sparkSession.range(1) if self.first and self.last else events
        bounds_df = source_df.select(
            first.alias("first"), add_duration(last, MICROSECOND).alias("end")
        )
        # A single outlier timestamp can produce millions of ticks, so distribute them across tasks in blocks.
        block_ticks = Ticks(TICKS_PER_BLOCK * self.every)
        blocks_df = bounds_df.withColumn(
            "block",
            block_ticks.between(floor_to("first", block_ticks.every), col("end")),
        )
        block_bounds = greatest("first", "block"), least(
            "end", add_duration("block", block_ticks.every)
        )
        num_partitions = int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return blocks_df.repartition(num_partitions, "block").select(
            self.between(*block_bounds).alias("tick")
        )
