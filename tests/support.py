"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.operators import history
from gaugeline.sources.inputs import stream_path
from gaugeline.sources.schemas import SCHEMAS

BASE_TIME = datetime(2025, 4, 3, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (noon UTC)."""
    return BASE_TIME + timedelta(**offset)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string. Missing values are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_input(folder: Path, name: str, rows: Iterable[Mapping]) -> str:
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


class FileStreamSource:
    """A streaming source directory where each added file becomes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self.output = str(folder / "output")
        self._spark = spark
        self._name = name
        self._source = folder / "source"
        self._files = 0
        self._source.mkdir()

    def add(self, rows: Iterable[Mapping]) -> DataFrame:
        self._files += 1
        path = self._source / f"{self._files}.parquet"
        pq.write_table(make_arrow_table(self._name, rows), path)
        os.utime(path, (BASE_TIME.timestamp() + self._files,) * 2)
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_path(
            self._spark, str(self._source), self._name, files_per_batch=1
        )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps, sorted by ``order_by``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def values(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in records(df, *(order_by or [column]))]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sorted_rows(df.toArrow(), list(columns or df.columns))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order and floating-point rounding error."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(left.column_names) == sorted(right.column_names)
    assert left.num_rows == right.num_rows
    columns = sorted(
        left.column_names,
        key=lambda name: pa.types.is_floating(left.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(left, columns), _sorted_rows(right, columns)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in row {actual_row[:6]}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Split every table into about 256 slices so that small inputs exercise the large-table code paths."""
    with settings(spark, {history.MAX_UNSPLIT_ROWS_SETTING: 0}), patch.object(
        history, "SLICES_PER_PARTITION", 32
    ):
        yield


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
