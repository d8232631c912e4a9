"""Parquet tables with atomic commits, for clusters without a transactional table format.

Spark writes the data for each change to a new directory. A small commit file then lists the directories
that make up the table. A failure at any point leaves the previous version intact, files are never
overwritten, and writes that carry a ``WriteMarker`` are idempotent.
"""

from __future__ import annotations

import json
import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType

from gaugeline.functions.clock import DAY, HOUR, floor_to, to_micros, format_utc
from gaugeline.operators.lookup import filter_by_keys
from gaugeline.sources.files import Workspace

log = logging.getLogger(__name__)

COMMITS_DIR = "_commits"
READER_GRACE = timedelta(hours=1)
WRITES_PER_COMPACTION = 64
MAX_SPANS = 16

# Supported partition granularities, each with its duration and the date pattern of its directory names.
PERIODS = {"day": (DAY, "yyyy-MM-dd"), "hour": (HOUR, "yyyy-MM-dd'T'HH")}

# An inclusive (start, end) time range in epoch microseconds.
Span = tuple[int, int]


class WriteMarker(NamedTuple):
    """An idempotency token: a writer name and an increasing sequence number, such as a micro-batch ID."""

    writer: str
    number: int


class DataPart(NamedTuple):
    """A directory of Parquet files, with the bounds of its time column in epoch microseconds."""

    name: str
    first: int
    last: int
    compacted: bool = False


class Table:
    """A table at ``path``, created with ``schema`` if it does not exist.

    ``time_column``, which must not be null, lets reads, upserts and expiration skip data parts outside the
    relevant time range. ``period`` also partitions each write by UTC day or hour. If ``key`` is set,
    appended rows supersede all earlier rows with the same key. An existing table keeps its schema and
    layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        time_column: str | None = None,
        period: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self._folder = Workspace(spark, path)
        self._retired: dict[str, float] = {}
        self._version = self._count_commits() - 1
        self._head = self._read_commit(self._version) if self._version >= 0 else {}
        if not self._head:
            if schema is None:
                raise FileNotFoundError(f"There is no table at {path}.")
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            layout = {
                "schema": struct_type.toNullable().jsonValue(),
                "time_column": time_column,
                "period": period,
            }
            self._publish({**layout, "key": key, "parts": [], "marks": {}, "notes": {}})
        while key and not self._current().get("key"):
            self._publish({**self._head, "key": key})
        self._time_column, self._key = self._current()["time_column"], self._head.get(
            "key"
        )
        # Backward compatibility: version 0.1 supported only daily partitioning, stored as a "daily" flag.
        self._period = "day" if self._head.get("daily") else self._head.get("period")

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current()["schema"])

    @property
    def notes(self) -> dict:
        """Key-value metadata that writers committed along with their data."""
        return self._current()["notes"]

    def note(self, **notes: object) -> None:
        """Commit key-value metadata without writing any data."""
        self._commit([], notes=notes)

    def is_empty(self) -> bool:
        return not self._parts()

    def has(self, mark: WriteMarker | None) -> bool:
        """Return whether the write identified by ``mark`` has already been committed."""
        return (
            mark is not None
            and self._current()["marks"].get(mark.writer, -1) >= mark.number
        )

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return a snapshot unaffected by later commits, optionally filtered to an inclusive time range."""
        df = self._scan(self._parts(since, until))
        if since is not None:
            df = df.where(col(self._time_column) >= since)
        if until is not None:
            df = df.where(col(self._time_column) <= until)
        return df

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the single-column ``keys_df``."""
        return self._scan(self._parts(), keys_df)

    def spans_of(self, df: DataFrame) -> list[Span]:
        """Return up to ``MAX_SPANS`` sorted time ranges that cover ``df``, split at the largest gaps."""
        if not self._time_column:
            return [(0, 0)]
        hourly_df = df.groupBy(floor_to(self._time_column, HOUR)).agg(
            *self._time_bounds()
        )
        bounds = sorted((row["first"], row["last"]) for row in hourly_df.collect())
        indices_by_gap = sorted(
            range(1, len(bounds)),
            key=lambda index: bounds[index - 1][1] - bounds[index][0],
        )
        split_indices = sorted({0, *indices_by_gap[: MAX_SPANS - 1], len(bounds)})
        return [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in pairwise(split_indices)
        ]

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Return the current rows within any of the given time ranges."""
        df = self._scan(self._overlapping(spans))
        if not self._time_column:
            return df
        bounds = ([timestamp_micros(lit(bound)) for bound in span] for span in spans)
        return df.where(
            reduce(
                or_,
                (col(self._time_column).between(*span) for span in bounds),
                lit(False),
            )
        )

    def append(
        self,
        df: DataFrame,
        mark: WriteMarker | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append rows. Columns are matched by name and cast to the table schema; extra columns are dropped."""
        if not self.has(mark):
            self._commit(self._write(df), mark=mark, notes=notes)
            self._compact_if_due()

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        mark: WriteMarker | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Append the rows whose keys are not in the table yet. Rows with equal keys must have equal timestamps."""
        if self.has(mark):
            return
        if not self.is_empty():
            df = _anti_join(df, self.read_spans(self.spans_of(df)), keys)
        self.append(df, mark, notes)

    def replace(self, df: DataFrame, mark: WriteMarker | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        if not self.has(mark):
            parts = self._parts()
            self._commit(self._write(df), parts, mark)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        mark: WriteMarker | None = None,
    ) -> None:
        """Replace the data parts that overlap the time ranges of ``df`` with ``merge_fn(existing_df, df)``."""
        if not self.has(mark):
            parts = [] if self.is_empty() else self._overlapping(self.spans_of(df))
            self._commit(self._write(merge_fn(self._scan(parts), df)), parts, mark)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], mark: WriteMarker | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""
        self.merge(
            df,
            lambda existing_df, new_df: _anti_join(
                existing_df, new_df, keys
            ).unionByName(new_df),
            mark,
        )

    def expire(self, cutoff: datetime, exact: bool = True) -> None:
        """Delete rows older than ``cutoff``. Data parts that span it are rewritten if ``exact``, otherwise kept."""
        expired = [
            part
            for part in self._parts()
            if (part.first if exact else part.last) < to_micros(cutoff)
        ]
        straddling = [part for part in expired if part.last >= to_micros(cutoff)]
        retained = (
            self._write(self._scan(straddling).where(col(self._time_column) >= cutoff))
            if straddling
            else []
        )
        if expired:
            self._commit(retained, expired)

    def compact(self, since: datetime | None = None) -> None:
        """Compact data parts into well-sized files, skipping parts that start before ``since``."""
        parts = [
            part
            for part in self._parts()
            if since is None or part.first >= to_micros(since)
        ]
        if len(parts) > 1:
            self._rewrite(parts)

    def add_columns(
        self, schema: str, defaults: Mapping[str, str] | None = None
    ) -> list[str]:
        """Add the missing columns of ``schema`` and return their names. No data files are rewritten.

        ``defaults`` are SQL literals that Spark's Parquet reader supplies for files without the column.
        """
        table_schema = self.schema
        defaults = defaults or {}
        missing_fields = [
            field
            for field in StructType.fromDDL(schema)
            if field.name not in table_schema.names
        ]
        for field in missing_fields:
            metadata = (
                {"EXISTS_DEFAULT": defaults[field.name]}
                if field.name in defaults
                else {}
            )
            table_schema.add(StructField(field.name, field.dataType, metadata=metadata))
        if missing_fields:
            self._commit([], schema=table_schema)
        return [field.name for field in missing_fields]

    def sweep(self, grace_period: timedelta = READER_GRACE) -> None:
        """Delete directories written by this instance that have been unreferenced for at least ``grace_period``."""
        for name, retired_at in list(self._retired.items()):
            if time.monotonic() - retired_at >= grace_period.total_seconds():
                self._folder.remove_own(name)
                del self._retired[name]

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference, for external cleanup while no writer is running."""
        names = [name for name in self._folder.names() if name != COMMITS_DIR]
        if self._period:
            names = [
                partition_dir
                for name in names
                for partition_dir in self._period_folders(name)
            ]
        referenced = {part.name for part in self._parts()}
        return [
            f"{self._folder.path}/{name}" for name in names if name not in referenced
        ]

    def _count_commits(self) -> int:
        """Count commits by binary search instead of listing them all, since versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._folder.read_text(_commit_path(version)))

    def _current(self) -> dict:
        while self._folder.exists(_commit_path(self._version + 1)):
            self._head = self._read_commit(self._version + 1)
            self._version += 1
        return self._head

    def _parts(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> list[DataPart]:
        return [
            part
            for part in map(DataPart._make, self._current()["parts"])
            if (since is None or part.last >= to_micros(since))
            and (until is None or part.first <= to_micros(until))
        ]

    def _overlapping(self, spans: Sequence[Span]) -> list[DataPart]:
        return [
            part
            for part in self._parts()
            if any(part.first <= end and part.last >= start for start, end in spans)
        ]

    def _compact_if_due(self) -> None:
        """Compact once enough small writes accumulate. Only keyed tables rewrite already compacted parts."""
        uncompacted = [part for part in self._parts() if not part.compacted]
        if (
            len({part.name.partition("/")[0] for part in uncompacted})
            >= WRITES_PER_COMPACTION
        ):
            self._rewrite(self._parts() if self._key else uncompacted)

    def _rewrite(self, parts: Sequence[DataPart]) -> None:
        df = self._scan(parts)
        if sort_column := self._key or self._time_column:
            df = df.repartitionByRange(sort_column).sortWithinPartitions(sort_column)
        self._commit(
            [part._replace(compacted=True) for part in self._write(df, version=0)],
            parts,
        )

    def _time_bounds(self) -> list[Column]:
        micros = unix_micros(self._time_column) if self._time_column else lit(0)
        return [F.min(micros).alias("first"), F.max(micros).alias("last")]

    def _scan(
        self, parts: Sequence[DataPart], keys_df: DataFrame | None = None
    ) -> DataFrame:
        schema = self.schema
        if not parts:
            return (
                self.spark.range(1)
                .limit(0)
                .selectExpr(*(_build_cast_sql("NULL", field) for field in schema))
            )
        merge_on_read = self._key and len(parts) > 1
        reader = self.spark.read.schema(
            schema.add("_version", "long") if merge_on_read else schema
        )
        df = reader.parquet(*(f"{self._folder.path}/{part.name}" for part in parts))
        if keys_df is not None:
            df = filter_by_keys(df, keys_df)
        if not merge_on_read:
            return df
        is_latest = col("_version").eqNullSafe(
            F.max("_version").over(Window.partitionBy(self._key))
        )
        return df.withColumn("_version", is_latest).where("_version").drop("_version")

    def _write(self, df: DataFrame, version: int | None = None) -> list[DataPart]:
        name = self._folder.fresh_name()
        observation = Observation()
        cast_exprs = (
            _build_cast_sql(f"`{field.name}`", field) for field in self.schema
        )
        df = df.selectExpr(*cast_exprs).observe(observation, *self._time_bounds())
        if self._key:
            df = df.withColumn(
                "_version",
                lit(self._version + 1 if version is None else version).cast("long"),
            )
        writer = df.write
        if self._period:
            duration, pattern = PERIODS[self._period]
            writer = df.withColumn(
                self._period, format_utc(self._time_column, pattern)
            ).write.partitionBy(self._period)
        writer.parquet(f"{self._folder.path}/{name}")

        min_ts = observation.get.get("first")
        max_ts = observation.get.get("last")
        if min_ts is None:
            self._folder.remove_own(name)
            return []
        if not self._period:
            return [DataPart(name, min_ts, max_ts)]
        starts = {
            path: _period_start_micros(path.rpartition("=")[2])
            for path in self._period_folders(name)
        }
        return [
            DataPart(path, max(min_ts, ts), min(max_ts, ts + to_micros(duration) - 1))
            for path, ts in starts.items()
        ]

    def _period_folders(self, name: str) -> list[str]:
        return [
            f"{name}/{entry}"
            for entry in self._folder.names(name)
            if entry.startswith(f"{self._period}=")
        ]

    def _commit(
        self,
        added_parts: Sequence[DataPart],
        removed_parts: Sequence[DataPart] = (),
        mark: WriteMarker | None = None,
        notes: Mapping | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Commit the change on top of the latest version, retrying if a concurrent writer commits first."""
        removed = set(removed_parts)
        while not self.has(mark):
            head = self._current()
            parts = list(map(DataPart._make, head["parts"]))
            if not removed.issubset(parts):
                raise RuntimeError(
                    f"Another writer changed the same rows of {self._folder.path}; run the job again."
                )
            updates = {
                "schema": schema.jsonValue() if schema else head["schema"],
                "parts": [
                    *(part for part in parts if part not in removed),
                    *added_parts,
                ],
                "marks": {**head["marks"], **dict([mark] if mark else [])},
                "notes": {**head["notes"], **(notes or {})},
            }
            if self._publish({**head, **updates}):
                break
        self._retired.update(
            {
                part.name: time.monotonic()
                for part in removed
                if self._folder.owns(part.name)
            }
        )
        if orphans := [
            f"{self._folder.path}/{part.name}"
            for part in removed
            if not self._folder.owns(part.name)
        ]:
            log.warning(
                "Folders of an earlier run are no longer used and can be deleted: %s",
                " ".join(sorted(orphans)),
            )
        self.sweep()

    def _publish(self, commit: dict) -> bool:
        return self._folder.publish_text(
            _commit_path(self._version + 1), json.dumps(commit)
        )


def _build_cast_sql(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}.json"


def _period_start_micros(label: str) -> int:
    """Parse a partition value into epoch microseconds.

    Uses NumPy because an unset device clock can report a year outside the range of ``datetime``.
    """
    return int(np.datetime64(label, "us").astype("int64"))


def _anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keys_df = right_df.select(*(col(key).alias(f"_known_{key}") for key in keys))
    return left_df.join(
        keys_df,
        [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys],
        "left_anti",
    )
