"""Flatten reply trees into conversations and render them as ChatML training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from gaugeline.llm.frames import stored
from gaugeline.llm.text import slice_spans, text_or_empty
from gaugeline.operators.ranking import with_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Escaping ensures that no text contains the special token prefix and that no role contains a newline.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    Each row, including duplicates, becomes a reply to the previous one. Null turns sort last, and ties are broken by
    role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one row per selected path: ``conv_id``, ``leaf_id``, ``rank``, ``score``, ``formatted``, ``loss_spans``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Root-to-leaf paths
    within a ``conv_id`` are ranked by highest mean score, then greatest length, then smallest leaf id. Set
    ``paths_per_tree`` to None to keep all paths. ``loss_spans`` holds the end-exclusive code point offsets of the
    trained roles' texts.

    A null role or text is treated as empty and a null score as 0. A null ``conv_id`` or ``message_id`` is a valid id.
    A message whose parent is null or missing is a root; one whose ancestors form a cycle is excluded from all paths.
    Rows with the same ids are deduplicated, keeping the highest score. Empty input produces an empty result, and other
    columns are ignored.
    """

    def node_key(id_col: str) -> Column:
        return struct(
            "conv_id",
            col(id_col)
            .cast(messages.schema["message_id"].dataType)
            .alias("message_id"),
        )

    message_struct = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        when(col("parent_id").isNotNull(), node_key("parent_id")).alias("parent"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    # Group by the raw columns to avoid shuffling the text when the input is already partitioned by conversation.
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(message_struct).alias("message")
    )
    nodes = stored(
        deduplicated.select(node_key("message_id").alias("node"), "message.*"),
        "messages",
    )
    jumps, resolved = _compute_ancestor_jumps(nodes)
    top_leaves = _select_top_leaves(nodes, resolved, paths_per_tree)
    rank = col("rank").cast("long").alias("rank")
    path = struct(
        "node.conv_id", col("node.message_id").alias("leaf_id"), rank, "score"
    ).alias("path")
    path_leaves = stored(
        top_leaves.select(path, "node", col("length").alias("depth")), "chosen-leaves"
    )
    members = reduce(_expand_ancestors, reversed(jumps), path_leaves)
    return _format_paths(members.join(nodes, "node"), trained_roles)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with unescaped ``role`` and ``text``."""
    pattern = lit(rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n")
    roles, texts = (
        transform(regexp_extract_all(formatted, pattern, lit(group)), unescaped)
        for group in (1, 2)
    )
    return zip_with(
        roles, texts, lambda role, text: struct(role.alias("role"), text.alias("text"))
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return transform(slice_spans(formatted, loss_spans), unescaped)


def unescaped(text: Column) -> Column:
    return _replace_all(
        text, [(escape, plain) for plain, escape in reversed(_ROLE_ESCAPES)]
    )


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _compute_ancestor_jumps(
    nodes: DataFrame,
) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Compute each node's ``ancestor`` 1, 2, 4, ... levels up, and the ``length`` and ``total`` score of its root path.

    Uses pointer jumping: each self-join doubles the distance covered by nodes that have not yet passed their root.
    Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes are in or below a cycle.
    """
    initial_cols = (
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    level = nodes.select("node", *initial_cols)
    has_ancestor = col("ancestor").isNotNull()
    jumps = []
    resolved = level.where(~has_ancestor)
    prev_count = None
    while (count := (unresolved := level.where(has_ancestor)).count()) not in (
        0,
        prev_count,
    ):
        jumps.append((2 ** len(jumps), unresolved.select("node", "ancestor")))
        ancestor_path = struct("ancestor", "length", "total").alias("above")
        joined = unresolved.join(
            resolved.union(unresolved).select(
                col("node").alias("ancestor"), ancestor_path
            ),
            "ancestor",
            "left",
        )
        sums = (
            (col(name) + zeroifnull(f"above.{name}")).alias(name)
            for name in ("length", "total")
        )
        level = stored(joined.select("node", "above.ancestor", *sums), "ancestors")
        resolved = resolved.union(level.where(~has_ancestor))
        prev_count = count
    return jumps, resolved


def _select_top_leaves(
    nodes: DataFrame, resolved: DataFrame, limit: int | None
) -> DataFrame:
    """Return the top ``limit`` leaves per conversation with their ``rank``, or all leaves if ``limit`` is None.

    To handle skew, a very large tree is pruned to its top leaves before the shuffle, or ranked in slices if unlimited.
    """
    parents = nodes.select(col("parent").alias("node")).distinct()
    leaves = resolved.join(parents, "node", "left_anti").withColumns(
        {"conv_id": col("node.conv_id"), "score": col("total") / col("length")}
    )
    sort_keys = [0 - col("score"), -col("length"), col("node.message_id")]
    if limit is None:
        return with_row_number(leaves, sort_keys, ["conv_id"]).withColumnRenamed(
            "place", "rank"
        )
    rank = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return leaves.withColumn("rank", rank).where(col("rank") <= limit)


def _expand_ancestors(members: DataFrame, jump: tuple[int, DataFrame]) -> DataFrame:
    """Add to each path the ancestor at the jump's distance from every member that is deep enough to have one."""
    distance, ancestors = jump
    with_ancestor = members.where(col("depth") > distance).join(ancestors, "node")
    new_members = with_ancestor.select(
        "path", "ancestor", col("depth") - distance
    ).toDF(*members.columns)
    return members.union(stored(new_members, "path-members"))


def _format_paths(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    body = _replace_all(col("text"), _TEXT_ESCAPES)
    suffix = f"{TURN_END}\n"
    turn_text = concat(
        lit(TURN_START),
        _replace_all(col("role"), _ROLE_ESCAPES),
        lit("\n"),
        body,
        lit(suffix),
    )
    n_trained = when(col("role").isin(*trained_roles), length(body))
    rendered = turns.select(
        "path", "depth", turn_text.alias("marked"), n_trained.alias("n_trained")
    )
    end = F.sum(length("marked")).over(
        Window.partitionBy("path").orderBy("depth")
    ) - len(suffix)
    span = struct((end - col("n_trained")).alias("start"), end.alias("end"))
    with_spans = rendered.withColumn("loss", when(col("n_trained").isNotNull(), span))
    paths = with_spans.groupBy("path").agg(
        sort_array(collect_list(struct("depth", "marked", "loss"))).alias("turns")
    )
    return paths.select(
        "path.*",
        array_join("turns.marked", "").alias("formatted"),
        array_compact("turns.loss").alias("loss_spans"),
    )
