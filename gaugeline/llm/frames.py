"""Shared DataFrame helpers for building document keys, joining results back and materializing intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    spark_partition_id,
    struct,
    xxhash64,
)

from gaugeline.llm.text import text_or_empty
from gaugeline.operators.lookup import lookup_join
from gaugeline.session import checkpointed, create_run_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null key that sorts by ``doc_id`` and distinguishes documents with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64(text_or_empty(), *extra_cols).alias("digest"))


def select_keyed_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the ``document`` key, non-null ``text`` and any ``extra_cols``, which are also hashed into the key."""
    aliased = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(
        document_key(*extra_cols.values()).alias("document"),
        text_or_empty().alias("text"),
        *aliased,
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``document``, onto ``docs``."""
    join_key = temp_column_name()
    result_cols = [name for name in results.columns if name != "document"]
    keyed = docs.withColumn(join_key, document_key(*extra_cols)).drop(*result_cols)
    return keyed.join(
        results.withColumnRenamed("document", join_key), join_key, "left"
    ).drop(join_key)


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def select_evaluated_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` so that downstream filters, lambdas and explodes reuse the values without recomputing them."""
    return df.select(inline(array(struct(*columns))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a large intermediate as compressed Parquet on shared storage so Spark can free its shuffle files."""
    spark = df.sparkSession
    path = create_run_path(spark, name)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Rows are range partitioned on the sort order, so large groups are spread across tasks. Each partition is summed
    independently and then offset by the totals of the preceding partitions.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = ["_range", *group_by]
    totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offset_window = Window.partitionBy(*group_by).orderBy("_range")
    offsets = totals.select(
        *keys, (F.sum("_total").over(offset_window) - col("_total")).alias("_shift")
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = lookup_join(partitioned, offsets, keys).withColumn(
        name, col("_shift") + F.sum(value).over(local_window)
    )
    return summed.drop("_range", "_shift")
