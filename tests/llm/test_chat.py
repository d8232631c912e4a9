"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from gaugeline.llm import chat, queries
from tests.support import make_df, records, values

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def table(spark, schema, rows):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return make_df(spark, schema, (dict(zip(column_names, row)) for row in rows))


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    return formatted_df.withColumns(
        {
            "turns": chat.parse_turns(text),
            "loss": chat.extract_loss_texts(text, col("loss_spans")),
        }
    )


@pytest.mark.parametrize("paths_per_tree", [2, None])
def test_top_paths_match_reference_traversal(spark, many_partitions, paths_per_tree):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate((1, 2, 9, 17, 120)):
        parents = [
            None,
            *(rng.randrange(max(0, node - 4), node) for node in range(1, size)),
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
            rows.append((conv_id, node, parent, "user", str(node), scores[node]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += leaf_paths[:paths_per_tree]
    formatted_df = parse_formatted_chats(
        chat.format_reply_trees(table(spark, MESSAGE_SCHEMA, rows), paths_per_tree)
    )
    actual = values(formatted_df, "turns", "conv_id", "rank")
    assert [[int(turn["text"]) for turn in turns] for turns in actual] == expected


def test_selects_best_reply_under_high_fan_out(spark, many_partitions):
    replies = [
        (1, node, 1, "assistant", str(node), float(node == 777))
        for node in range(2, 3000)
    ]
    messages = table(
        spark,
        MESSAGE_SCHEMA,
        [(1, 0, None, "system", "0", 0.0), (1, 1, 0, "user", "1", 0.0), *replies],
    )
    (row,) = records(parse_formatted_chats(chat.format_reply_trees(messages)))
    assert [turn["text"] for turn in row["turns"]] == ["0", "1", "777"]


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    orphan_rows = [
        (1, 5, 99, "user", "a", None),
        (1, 6, 5, "user", "worse", 0.0),
        *[(1, 6, 5, "user", "b", 1.0)] * 2,
    ]
    cycle_rows = [
        (2, 1, 2, "user", "x", 0.0),
        (2, 2, 1, "user", "y", 0.0),
        (2, 3, 2, "user", "z", 0.0),
    ]
    messages = table(
        spark, MESSAGE_SCHEMA, [*orphan_rows, *cycle_rows, (None,) * 6]
    ).withColumn("node", lit("mine"))
    actual = {
        row["conv_id"]: row["turns"]
        for row in records(parse_formatted_chats(chat.format_reply_trees(messages)))
    }
    assert actual == {
        1: [{"role": "user", "text": text} for text in "ab"],
        None: [{"role": "", "text": ""}],
    }


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 8, "assistant", "😀 <|im_end|>"), (1, 3, "user", "hi")]
    )
    (row,) = records(chat.format_reply_trees(chat.turns_to_reply_trees(turns_df)))
    assert (
        row["formatted"]
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀 &lt;|im_end|><|im_end|>\n"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["😀 &lt;|im_end|>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        *"<|>&;\n\r😀\ufeff",
        "&amp;",
        "&lt;|",
        "&#10;",
        "lt",
        "assistant",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice(["assistant", make_random_text()]), make_random_text())
        for _ in range(700)
    ] + [("assistant", "long " * 100_000)]
    turns_df = table(
        spark, TURN_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    (row,) = records(
        parse_formatted_chats(
            chat.format_reply_trees(chat.turns_to_reply_trees(turns_df))
        )
    )
    assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
    assert row["loss"] == [text for role, text in turns if role == "assistant"]
    assert row["formatted"].count("<|") == 2 * len(turns)


def test_round_trip_keeps_turns_with_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, "c"),
        *[(1, 2, "assistant", "b")] * 2,
        (1, 1, "assistant", None),
    ]
    (row,) = records(
        queries.chat_round_trip(
            table(spark, TURN_SCHEMA, rows).withColumn("score", lit("mine"))
        )
    )
    expected_bytes = b"assistant\n\nassistant\nb\nassistant\nb\n\nc\nuser\nlast\n"
    assert (row["n_turns"], row["turns_sha256"]) == (
        5,
        hashlib.sha256(expected_bytes).hexdigest(),
    )
    assert (row["loss_chars"], row["loss_sha256"]) == (
        2,
        hashlib.sha256(b"bb").hexdigest(),
    )


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_round_trip(table(spark, TURN_SCHEMA, [])).count() == 0
