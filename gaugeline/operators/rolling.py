"""Rolling means and second moments over several trailing windows, at a cost nearly independent of window length.

Spark re-aggregates a sliding frame for every row, so a 60-row window costs 60 steps per row. Here each window
is built by merging a few blocks of the next shorter length. Unlike a running sum, each result depends only on
the rows in its window, so it is bit-identical regardless of where a slice or micro-batch begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    expr,
    lag,
    least,
    lit,
    row_number,
    struct,
    var_pop,
)

from gaugeline.operators.history import WindowFrames


def with_moments(
    df: DataFrame,
    frames: WindowFrames,
    signals: Sequence[str],
    lengths: Sequence[int],
    spread_up_to: int,
) -> DataFrame:
    """For each window length L, add the window's row count ``rows_L`` and the struct ``moments_L``.

    For each signal, the struct holds ``<signal>_mean`` and, for L up to ``spread_up_to``, ``<signal>_m2``:
    the sum of squared deviations from the mean. Signals must be non-null, and each length must be a multiple
    of the previous one.
    """
    row_counts = {
        f"rows_{length}": least("_position", lit(length)) for length in lengths
    }
    df = df.withColumn("_position", row_number().over(frames.ordered())).withColumns(
        row_counts
    )
    if len(lengths) == 1:
        return _with_sliding_moments(df, frames, signals, lengths[0]).drop("_position")

    df = df.selectExpr(
        "*",
        _build_struct_sql(
            "moments_1", {f"{signal}_mean": f"double({signal})" for signal in signals}
        ),
    )
    for block_size, length in pairwise((1, *lengths)):
        if length % block_size:
            raise ValueError(
                f"A window of {length} rows can't be made of blocks of {block_size}."
            )
        df = _with_block_moments(
            df, frames, signals, block_size, length, length <= spread_up_to
        )
    return df.drop("_position", "moments_1")


def _with_sliding_moments(
    df: DataFrame, frames: WindowFrames, signals: Sequence[str], length: int
) -> DataFrame:
    """Compute moments with Spark's sliding frame, which is faster for a single short window with no blocks to reuse."""
    frame, moments = frames.last(length), []
    for signal in signals:
        moments.append(avg(signal).over(frame).alias(f"{signal}_mean"))
        moments.append(
            (var_pop(signal).over(frame) * count("*").over(frame)).alias(f"{signal}_m2")
        )
    return df.withColumn(f"moments_{length}", struct(*moments))


def _with_block_moments(
    df: DataFrame,
    frames: WindowFrames,
    signals: Sequence[str],
    block_size: int,
    length: int,
    include_m2: bool,
) -> DataFrame:
    """Merge the block ending at the current row with preceding blocks. Blocks before the first row have zero weight."""
    current_block = f"moments_{block_size}"
    offsets = range(block_size, length, block_size)
    lagged_blocks = {
        f"_block_{offset}": coalesce(
            lag(current_block, offset).over(frames.ordered()), current_block
        )
        for offset in offsets
    }
    weights = {
        f"_rows_{offset}": expr(
            f"double(least({block_size}, greatest(0, _position - {offset})))"
        )
        for offset in offsets
    }

    moments = {}
    for signal in signals:
        # Centre on the current block's mean to keep the terms small and avoid catastrophic cancellation.
        deltas = {
            offset: f"(_block_{offset}.{signal}_mean - {current_block}.{signal}_mean)"
            for offset in offsets
        }
        weighted_delta_sum = " + ".join(
            f"_rows_{offset} * {delta}" for offset, delta in deltas.items()
        )
        moments[f"{signal}_mean"] = (
            f"{current_block}.{signal}_mean + ({weighted_delta_sum}) / rows_{length}"
        )
        if include_m2:
            m2_terms = [
                f"_rows_{offset} * {delta} * {delta}"
                for offset, delta in deltas.items()
            ]
            if block_size > 1:
                m2_terms += [
                    f"{current_block}.{signal}_m2",
                    *(
                        f"sign(_rows_{offset}) * _block_{offset}.{signal}_m2"
                        for offset in offsets
                    ),
                ]
            moments[f"{signal}_m2"] = (
                f"{' + '.join(m2_terms)} - ({weighted_delta_sum}) * ({weighted_delta_sum}) / rows_{length}"
            )
    merged_df = df.withColumns(lagged_blocks | weights).selectExpr(
        "*", _build_struct_sql(f"moments_{length}", moments)
    )
    return merged_df.drop(*lagged_blocks, *weights)


def _build_struct_sql(name: str, fields: dict[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {field}' for field, value in fields.items())}) AS {name}"
