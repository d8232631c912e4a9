"""Join a lookup table with one row per key to a large table whose keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

MAX_PUSHDOWN_KEYS = 200


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``df`` using a null-safe join on ``keys``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits skewed partitions,
    but only when both sides come directly from the join's own shuffle, which is not the case after a ``groupBy``
    on the same keys. Using a single struct as the join key forces that shuffle.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_df = lookup_df.select(struct(*keys).alias("_key"), *value_cols)
    return df.join(keyed_df, struct(*keys) == col("_key"), how).drop("_key")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in the single-column ``keys_df``. Small key sets are pushed down as a scan filter."""
    (key_col,), distinct_keys = keys_df.columns, keys_df.distinct()
    key_values = [value for value, in distinct_keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.where(col(key_col).isin(key_values))
    return lookup_join(df, distinct_keys.dropna(), [key_col], "left_semi")
