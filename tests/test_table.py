from datetime import timedelta
from pathlib import Path

import pytest
from gaugeline.sources import table as table_module
from gaugeline.sources.files import Folder, Workspace
from gaugeline.sources.table import WriteMarker, Table
from tests.builders import numbered
from tests.support import at, make_df, records, values

SCHEMA = "id int, time timestamp, note string"


def hours(spark, *hour_offsets, note=None):
    return make_df(
        spark,
        SCHEMA,
        ({"id": hour, "time": at(hours=hour), "note": note} for hour in hour_offsets),
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, "time", period="day")


def test_new_table_is_empty_and_missing_table_raises(spark, table, tmp_path):
    table.append(hours(spark))
    assert table.is_empty() and table.read().columns == ["id", "time", "note"]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "elsewhere"))


def test_append_with_write_marker_is_idempotent_after_reopening(spark, table, tmp_path):
    table.append(hours(spark, 1), WriteMarker("job", 0))
    reopened = Table(spark, str(tmp_path))
    reopened.append(hours(spark, 1), WriteMarker("job", 0))
    reopened.append(hours(spark, 2), WriteMarker("other job", 0))
    assert values(table.read(), "id") == [1, 2]


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(hours(spark, 1, 30, note="first"), ["id"])
    table.append_new(hours(spark, 30, 31, note="second"), ["id"])
    assert values(table.read(), "note", "id") == ["first", "first", "second"]


def test_reads_and_upserts_prune_unrelated_day_partitions(spark, table):
    table.append(hours(spark, 1, 25, 26, 49, note="old"))
    other_partition_files = {
        path for path in table.read().inputFiles() if "2025-04-04" not in path
    }
    assert not other_partition_files & set(
        table.read(at(hours=25), at(hours=25)).inputFiles()
    )
    table.upsert(hours(spark, 26, 27, note="new"), ["id"])
    assert values(table.read(), "note", "id") == ["old", "old", "new", "new", "old"]
    assert other_partition_files < set(table.read().inputFiles())


def test_failure_before_commit_preserves_previous_version(
    spark, table, tmp_path, monkeypatch
):
    table.append(hours(spark, 1, 2))

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", fail_commit)
        table.expire(at(hours=2))
    reopened = Table(spark, str(tmp_path))
    assert values(reopened.read(), "id") == [1, 2]
    assert len(reopened.unused_folders()) == 1


def test_merge_raises_on_concurrent_write_conflict(spark, table, tmp_path):
    table.append(hours(spark, 1))

    def merge_with_concurrent_write(_, updates_df):
        Table(spark, str(tmp_path)).replace(hours(spark, 1, note="theirs"))
        return updates_df

    with pytest.raises(RuntimeError, match="Another writer"):
        table.merge(hours(spark, 1, note="ours"), merge_with_concurrent_write)
    assert values(table.read(), "note") == ["theirs"]


def test_cleanup_removes_only_folders_created_by_current_run(
    spark, table, tmp_path, caplog
):
    table.append(hours(spark, 1))
    reopened = Table(spark, str(tmp_path))
    reopened.append(hours(spark, 2))
    reopened.expire(at(days=9))
    reopened.sweep(timedelta(0))
    (orphan_folder,) = reopened.unused_folders()
    assert reopened.is_empty() and values(spark.read.parquet(orphan_folder), "id") == [
        1
    ]
    assert orphan_folder in caplog.text
    with pytest.raises(PermissionError):
        Workspace(spark, str(tmp_path)).remove_own(Path(orphan_folder).parent.name)


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    for hour in range(3):
        table.append(hours(spark, hour))
    table.compact()
    assert (
        values(table.read(), "id") == [0, 1, 2] and len(table.read().inputFiles()) == 1
    )


def test_compaction_skips_older_folders(spark, table):
    for hour_offsets in ((0, 5), (3,), (4,)):
        table.append(hours(spark, *hour_offsets))
    older_files = set(table.read(until=at()).inputFiles())
    table.compact(since=at(hours=2))
    assert (
        values(table.read(), "id") == [0, 3, 4, 5]
        and len(set(table.read().inputFiles()) - older_files) == 1
    )


def test_table_opens_at_latest_version_regardless_of_version_count(spark, tmp_path):
    table = Table(spark, str(tmp_path / "wide"), "id int")
    for index in range(9):
        table.add_columns(f"column_{index} int")
        assert (
            Table(spark, str(tmp_path / "wide")).schema.names[-1] == f"column_{index}"
        )


def test_late_rows_do_not_scan_intermediate_partitions(spark, table):
    table.append(hours(spark, *range(0, 169, 6)))
    intermediate_files = table.read(at(hours=12), at(hours=150)).inputFiles()
    late_df = hours(spark, 0, 1, 168, 169, note="late")
    assert intermediate_files and not set(intermediate_files) & set(
        table.read_spans(table.spans_of(late_df)).inputFiles()
    )
    table.append_new(late_df, ["id"])
    assert values(table.read().where("note = 'late'"), "id") == [1, 169]


def test_sparse_timestamps_are_covered_within_span_limit(spark, table):
    sparse_df = hours(spark, *(index**2 for index in range(30)))
    table.append(sparse_df)
    spans = table.spans_of(sparse_df)
    assert (
        len(spans) == table_module.MAX_SPANS and table.read_spans(spans).count() == 30
    )


def test_keyed_table_returns_latest_write_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_COMPACTION", 3)
    keyed_table = Table(spark, str(tmp_path), SCHEMA, key="note")
    expected = {}
    for note, ids in [("a", [1, 2]), ("b", [3]), ("a", [4]), ("b", [5, 6]), ("c", [7])]:
        keyed_table.append(hours(spark, *ids, note=note))
        expected[note] = ids
        assert values(keyed_table.read(), "id") == sorted(sum(expected.values(), []))
    assert values(
        keyed_table.read_keys(hours(spark, 0, note="b").select("note")), "id"
    ) == [5, 6]
    assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) == 3
