"""Joins for skewed data, where one key (such as a host, line or fingerprint) may account for any share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugeline.session import checkpointed

BROADCAST_ROWS_SETTING = "spark.gaugeline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
KEY_BUCKETS = 1 << 16
SLICES_PER_PARTITION = 4


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a narrow, materialized ``right`` table, falling back to a salted join if it has too many rows."""
    max_broadcast_rows = int(
        left.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if right.count() <= max_broadcast_rows:
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` to spread them across tasks.

    A first pass counts ``left`` by key hash bucket, which bounds the size of the counts regardless of key cardinality.
    Each bucket is split into slices of a quarter of an average partition, and its ``right`` rows are replicated to
    every slice. The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    bucket_counts = checkpointed(left.groupBy(bucket.alias("_bucket")).count())
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_size = max(
        (bucket_counts.agg(F.sum("count")).first()[0] or 0)
        / n_partitions
        / SLICES_PER_PARTITION,
        1,
    )
    hot_buckets = bucket_counts.select(
        "_bucket", ceil(col("count") / slice_size).alias("_slices")
    ).where("_slices > 1")

    def with_slice_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_buckets), bucket == col("_bucket"), "left")

    salt = coalesce(pmod(xxhash64(*left.columns), col("_slices")), lit(0))
    all_salts = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
    salted_left = with_slice_count(left).select(*left.columns, salt.alias("_slice"))
    replicated_right = with_slice_count(right).select(
        *right.columns, all_salts.alias("_slice")
    )
    return salted_left.join(replicated_right, [*keys, "_slice"], how).drop("_slice")
