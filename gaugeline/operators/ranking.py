"""Top-N selection, latest-per-key deduplication and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from gaugeline.operators.history import History


def newest(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by descending ``order_by``, with their 1-based rank in ``place``.

    Each task keeps only its local top rows, so no more than ``limit`` rows are ever collected.
    """
    top_df = df.orderBy(*map(desc, order_by)).limit(limit)
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    return (
        top_df.agg(sort_array(collect_list(row_struct), asc=False).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select(
            (col("index") + 1).alias("place"), *(f"entry.{name}" for name in df.columns)
        )
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task pre-aggregates to one row per key before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    )
    return latest_df.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number by ascending ``order_by``, partitioned by ``keys`` if given."""
    return (
        History(df, keys, order_by).numbered(df, "place").select(*df.columns, "place")
    )
