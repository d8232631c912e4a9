"""Ordered per-key window operations that stay parallel under data skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. :class:`History` samples the input,
splits each skewed key into slices of consecutive rows, and evaluates the window per (key, slice).
State from earlier slices is then carried forward: one summary row per slice for running aggregates,
and a few boundary rows for trailing frames. Results match the plain window regardless of the slice
boundaries, and if no key is skewed the query plan is that of the plain window.

Boundaries use the full sort key, not just the timestamp, so a burst of rows with the same timestamp is also split.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    first,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.search import SortedValues

MAX_UNSPLIT_ROWS_SETTING = "spark.gaugeline.unsplitRows"
DEFAULT_MAX_UNSPLIT_ROWS = 200_000

MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

_id_counter = itertools.count()


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the current row and all preceding rows with the same key.

    ``fold`` aggregates in window order, ``summarise`` does the same for unordered rows given their
    sort key, and ``merge`` combines the result of earlier slices with that of the current slice.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda before, current: coalesce(before + current, current),
    )


def earliest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the first non-null value."""
    return RunningAggregate(
        value,
        lambda v: first(v, ignorenulls=True),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value (forward fill)."""
    return RunningAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda before, current: coalesce(current, before),
    )


@dataclass(frozen=True)
class WindowFrames:
    """Window specifications that share the same partitioning and sort columns."""

    partition: tuple[Column | str, ...]
    order: tuple[Column, ...]

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(
            *(column.desc() for column in self.order)
        )

    def so_far(self) -> WindowSpec:
        return self.ordered().rowsBetween(Window.unboundedPreceding, 0)

    def last(self, count: int) -> WindowSpec:
        """Return a window over the last ``count`` rows, including the current row."""
        return self.ordered().rowsBetween(1 - count, 0)

    def within(self, *columns: Column | str) -> WindowFrames:
        """Return frames that are also partitioned by ``columns``. They require no additional shuffle."""
        return WindowFrames((*self.partition, *columns), self.order)


class History:
    """Skew-aware windows over each key's rows, sorted ascending by ``order``, which must be unique within a key.

    With no keys, all rows form one group. ``df`` is used only to compute slice boundaries: it is counted eagerly
    and, if large, sampled. Pass the cheapest DataFrame that has the key and order columns; the methods accept
    any DataFrame with those columns, and leave a helper column for the next call to reuse.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = tuple(keys)
        self._order = tuple(
            col(column) if isinstance(column, str) else column for column in order
        )
        self._slice = f"_slice_{next(_id_counter)}"
        self._by_key = WindowFrames(self._keys, self._order)
        self._by_slice = self._by_key.within(self._slice)
        self._earlier_slices = (
            Window.partitionBy(*keys)
            .orderBy(self._slice)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        key_hash = xxhash64(*keys) if keys else lit(0)
        self._position = struct(
            key_hash.alias("key"),
            *(c.alias(f"by_{i}") for i, c in enumerate(self._order)),
        )
        self._cuts, skewed_key_hashes = _compute_slice_boundaries(
            df.select(self._position.alias("position"))
        )
        self._heavy = key_hash.isin(skewed_key_hashes) if keys else lit(True)

    @property
    def is_split(self) -> bool:
        """Whether any key was skewed enough to be split into slices."""
        return self._cuts.size > 0

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        df = self._sliced(df)
        running_window = self._by_slice.so_far()
        partial_df = df.withColumns(
            {
                name: a.fold(a.value).over(running_window)
                for name, a in aggregates.items()
            }
        )
        if not self.is_split:
            return partial_df

        summary_exprs = (
            a.summarise(a.value, self._position).alias(name)
            for name, a in aggregates.items()
        )
        slice_summaries = (
            df.where(self._heavy).groupBy(*self._keys, self._slice).agg(*summary_exprs)
        )
        before = struct(
            *(
                a.fold(col(n)).over(self._earlier_slices).alias(n)
                for n, a in aggregates.items()
            )
        )
        merged_cols = {
            name: a.merge(col("_before")[name], col(name))
            for name, a in aggregates.items()
        }
        return (
            self._handed_over(partial_df, slice_summaries, before)
            .withColumns(merged_cols)
            .drop("_before")
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running(df, **{name: total(lit(1))})

    def run_length(
        self,
        df: DataFrame,
        name: str,
        condition: Column,
        known_length: Column | None = None,
    ) -> DataFrame:
        """Count the consecutive rows ending at each row for which ``condition`` is true; null resets the count.

        A non-null ``known_length`` overrides that row's count, which lets a stream resume a run.
        """
        reset_value = when(~condition.eqNullSafe(True), 0)
        if known_length is not None:
            reset_value = coalesce(known_length, reset_value)
        partial_df = (
            self._sliced(df)
            .withColumn(
                "_row", row_number().over(self._by_slice.ordered()).cast("bigint")
            )
            .withColumn(
                "_start",
                F.last(col("_row") - reset_value, ignorenulls=True).over(
                    self._by_slice.so_far()
                ),
            )
        )
        if self.is_split:
            # Until its first reset, a slice inherits the start of the ongoing run, relative to its own first row.
            summary_exprs = F.max("_row").alias("rows"), max_by("_start", "_row").alias(
                "start"
            )
            slice_summaries = (
                partial_df.where(self._heavy)
                .groupBy(*self._keys, self._slice)
                .agg(*summary_exprs)
            )
            slice_summaries = slice_summaries.withColumn(
                "offset", zeroifnull(F.sum("rows").over(self._earlier_slices))
            )
            run_start = F.last(col("offset") + col("start"), ignorenulls=True).over(
                self._earlier_slices
            )
            partial_df = self._handed_over(
                partial_df, slice_summaries, zeroifnull(run_start) - col("offset")
            )
            partial_df = partial_df.withColumn("_start", coalesce("_start", "_before"))
        return partial_df.withColumn(name, col("_row") - zeroifnull("_start")).drop(
            "_row", "_start", "_before"
        )

    def trailing(
        self,
        df: DataFrame,
        lookback: int,
        compute: Callable[[DataFrame, WindowFrames], DataFrame],
    ) -> DataFrame:
        """Apply ``compute`` to add window columns that depend on at most ``lookback`` preceding rows of the key."""
        df = self._sliced(df)
        if not self.is_split:
            return compute(df, self._by_slice)

        # Only other boundary rows lie between a boundary row and a slice that needs it, however short the slices are.
        target_slices = collect_set(self._slice).over(
            self._by_key.ordered().rowsBetween(1, lookback)
        )
        overlap_df = (
            self._slice_ends(df.where(self._heavy), lookback)
            .withColumn("_borrowed", array_remove(target_slices, col(self._slice)))
            .withColumn(self._slice, explode("_borrowed"))
            .withColumn("_borrowed", lit(True))
        )
        padded_df = df.withColumn("_borrowed", lit(False)).unionByName(overlap_df)
        return (
            compute(padded_df, self._by_slice)
            .where(~col("_borrowed"))
            .drop("_borrowed")
        )

    def newest(self, df: DataFrame, count: int, rank_col: str = "place") -> DataFrame:
        """Keep each key's latest ``count`` rows, ranked from 1 (the latest) in ``rank_col``."""
        if self.is_split:
            df = self._sliced(df)
            df = df.where(~self._heavy).unionByName(
                self._slice_ends(df.where(self._heavy), count)
            )
        ranked_df = df.withColumn(
            rank_col, row_number().over(self._by_key.newest_first())
        )
        return ranked_df.where(col(rank_col) <= count).drop(self._slice)

    def _handed_over(
        self, df: DataFrame, slice_summaries: DataFrame, before: Column
    ) -> DataFrame:
        """Join the state carried over from earlier slices onto each row as ``_before``.

        Only skewed keys have ``slice_summaries``, so at most about 2 * MAX_SLICES rows are broadcast.
        """
        join_key = struct(*self._keys, self._slice)
        carryover_df = broadcast(
            slice_summaries.select(join_key.alias("_owner"), before.alias("_before"))
        )
        return df.join(carryover_df, join_key == col("_owner"), "left").drop("_owner")

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self._slice in df.columns:
            return df
        return df.withColumn(
            self._slice,
            when(self._heavy, self._cuts.count_up_to(self._position)).otherwise(0),
        )

    def _slice_ends(self, df: DataFrame, count: int) -> DataFrame:
        reverse_rank = row_number().over(self._by_slice.newest_first())
        return (
            df.withColumn("_from_end", reverse_rank)
            .where(col("_from_end") <= count)
            .drop("_from_end")
        )


def _compute_slice_boundaries(positions: DataFrame) -> tuple[SortedValues, list[int]]:
    """Return the sort positions at which new slices start, and the hashes of the keys that are split.

    The target slice size is a quarter of an average shuffle partition. The sample holds at most about
    ``MAX_SLICES * SAMPLES_PER_SLICE`` rows, regardless of input size.
    """
    conf = positions.sparkSession.conf
    max_unsplit_rows = int(
        conf.get(MAX_UNSPLIT_ROWS_SETTING, str(DEFAULT_MAX_UNSPLIT_ROWS))
    )
    row_count = positions.count()
    if row_count <= max_unsplit_rows:
        return SortedValues.empty(positions.schema["position"].dataType), []

    adaptive_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        adaptive_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    rows_per_slice = max(row_count // num_slices + 1, max_unsplit_rows // 8, 2)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = SortedValues.collect(
        positions.sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "rank",
            dense_rank().over(Window.partitionBy("position.key").orderBy("position")),
        )
        .where(col("rank") % stride == 0)
        .select("position")
        .distinct()
    )
    skewed_key_hashes = (
        positions.sparkSession.range(1)
        .select(array_distinct(boundaries.values["key"]))
        .first()[0]
    )
    return boundaries, skewed_key_hashes
