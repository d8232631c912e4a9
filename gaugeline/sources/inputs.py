"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gaugeline.sources.files import Folder
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.table import COMMITS_DIR, Table

log = logging.getLogger(__name__)

INPUT_SETTING = "spark.gaugeline.input"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema.

    Set ``spark.gaugeline.input.<table_name>`` to a comma-separated list of paths to override the location.
    """
    if override_paths := spark.conf.get(f"{INPUT_SETTING}.{table_name}", None):
        return read_paths(spark, override_paths.split(","), table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


@contextmanager
def redirected(
    spark: SparkSession, paths_by_input: Mapping[str, Sequence[str]]
) -> Iterator[None]:
    """Override input paths for queries built within this context, for example to read job output tables."""
    if unknown_inputs := paths_by_input.keys() - SCHEMAS.keys():
        raise ValueError(
            f"Unknown inputs {sorted(unknown_inputs)}; the inputs are {sorted(SCHEMAS)}."
        )
    for table_name, paths in paths_by_input.items():
        spark.conf.set(f"{INPUT_SETTING}.{table_name}", ",".join(paths))
    try:
        yield
    finally:
        for table_name in paths_by_input:
            spark.conf.unset(f"{INPUT_SETTING}.{table_name}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream."""
    return stream_path(
        spark, f"{data_dir}/{table_name}.parquet", table_name, files_per_batch
    )


def read_paths(spark: SparkSession, paths: Sequence[str], table_name: str) -> DataFrame:
    """Read and union plain Parquet paths or job output tables using the schema of ``table_name``."""

    def read_path(path: str) -> DataFrame:
        if Folder(spark, path).exists(COMMITS_DIR):
            return conform_to_schema(Table(spark, path).read(), table_name)
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)

    return reduce(DataFrame.unionByName, map(read_path, paths))


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Project and cast an upstream job's output to the schema of ``table_name``."""
    if table_name == "commute_events" and "commute_id" not in df.columns:
        log.warning(
            "These trips name no commute, so all routes count as commute 0. Land them with route-commutes."
        )
        df = df.withColumn("commute_id", lit(0))
    return df.to(StructType.fromDDL(SCHEMAS[table_name]))


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet with the schema of ``table_name``. Files added to a directory arrive in later micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source only accepts directories and globs, so wrap a single file name in a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)
