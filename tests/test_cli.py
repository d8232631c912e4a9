"""Tests for the CLI commands, chained as a scheduler would run them."""

import pytest

from gaugeline.cli import COMMANDS, main
from gaugeline.operators import fleet
from gaugeline.plans.statements import render_statement
from gaugeline.sources.table import Table
from tests.support import assert_same_rows, at, get_data_dir, run_sql, values


@pytest.fixture
def run(tmp_path):
    def run_command(command):
        main(
            [
                arg.format(data=get_data_dir("sf0.001"), out=tmp_path)
                for arg in command.split()
            ]
        )

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(run, capsys, name):
    with pytest.raises(SystemExit, match="0"):
        run(f"{name} --help")
    assert f"usage: gaugeline {name}" in capsys.readouterr().out


def test_query_applies_as_of_option(spark, run, tmp_path):
    run(
        "query fleet_status_counts --data {data} --as-of 2030-01-01 --output {out}/counts"
    )
    counts = spark.read.parquet(str(tmp_path / "counts")).first()
    assert counts.devices > 0 and counts.online_devices == 0


def test_query_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="device_list takes no as_of"):
        run("query device_list --data {data} --as-of now")


def test_streaming_kpis_from_broker_records_match_landed_events(run, table):
    run(
        "aggregate shop-kpis --source {data}/topic_messages.parquet --records --output {out}"
    )
    landed_sql = f"SELECT 0 AS id, * FROM ({render_statement('land_topic_events')})"
    expected = run_sql(
        f"WITH shop_events AS ({landed_sql}) FROM ({render_statement('shop_kpi_stream')})",
        get_data_dir("sf0.001"),
    )
    assert_same_rows(table("current"), expected)


def test_agent_backfills_from_last_processed_to_last_elapsed_tick(run, table):
    command = "price-agent --input {data}/shop_events.parquet --table {out}/decisions"
    run(f"{command} --first 2025-04-03T11:40 --last 2025-04-03T11:40")
    run(f"{command} --last 2025-04-03T11:54")
    assert values(table("decisions"), "decided_at") == [
        at(minutes=minutes) for minutes in (-20, -15, -10)
    ]


def test_landed_topics_feed_dashboards_agents_and_reports(
    spark, run, table, tmp_path, caplog
):
    run("land --source {data}/topic_messages.parquet --output {out}")
    shop_paths = "{out}/login_events {out}/click_events {out}/purchase_events"
    run(
        f"query shop_dashboard_refresh --read shop_events {shop_paths} --output {{out}}/board"
    )
    expected = run_sql(
        render_statement("topics_to_shop_board"), get_data_dir("sf0.001")
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "board")), expected)
    for agent in ("price-agent", "policy-agent"):
        run(f"{agent} --input {shop_paths} --table {{out}}/decisions --last 2025-04-04")
    assert set(values(table("decisions"), "agent_id")) == {"agent_sql", "agent_eshop"}
    run(
        "weekly-reports --input {out}/commute_events --table {out}/reports --run-date 2025-04-08"
    )
    assert (
        values(table("reports"), "kind") == ["weekly"]
        and "all routes count as commute 0" in caplog.text
    )


def test_trained_model_scores_topic_messages_for_dashboard(run, table, capsys):
    run("export-set prefailure --input {data}/sensor_runs.parquet --output {out}/set")
    run("train prefailure --input {out}/set --output {out}/model --trees 2 --depth 2")
    assert "roc_auc" in capsys.readouterr().out
    run(
        "consume topic_messages --source {data}/topic_messages.parquet --output {out}/live --model {out}/model/bundle"
    )
    assert (
        0
        < fleet.get_latest_readings(table("live/metrics")).count()
        <= table("live/status").count()
    )
    run("retention --table {out}/live/metrics --as-of 2999-01-01")
    assert (
        table("live/metrics").count() == 0
        and "day=2025-04-03" in capsys.readouterr().out
    )


def test_missing_input_file_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("train failure-type --input {out}/absent.csv --output {out}/model")
    assert "There is no CSV data set" in capsys.readouterr().err


def test_day_reviews_cover_every_routed_commute(run, table):
    run(
        "route-commutes --source {data}/topic_messages.parquet --stored {data}/commute_events.parquet --output {out}"
    )
    run("day-reviews --input {out}/events --table {out}/reports")
    assert (
        set(values(table("reports"), "commute_id"))
        == set(values(table("events"), "commute_id"))
        > set()
    )


def test_recent_alerts_reads_alert_log_over_given_time_range(
    spark, run, table, tmp_path
):
    run(
        "consume topic_messages --source {data}/topic_messages.parquet --output {out} --threshold 0 --board --finish"
    )
    run(
        "query recent_alerts --alert-log {out}/alerts --as-of 2025-04-05 --hours 48 --output {out}/panel"
    )
    scores = values(spark.read.parquet(str(tmp_path / "panel")), "ml_score")
    assert (
        len(scores) == min(100, table("alerts").where("ts >= '2025-04-03'").count())
        and scores[0] < 0.4
    )
    assert table("lists").count() > 0
