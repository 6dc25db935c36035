"""End-to-end CLI tests, from raw message ingestion to reports."""

from pathlib import Path

import pytest

from tests.support import NOON_MS, FakeBroker, message, rows, write_data_dir
from tonelake.catalog import all_jobs
from tonelake.cli import ROOT_ENV_VAR, build_parser, main, open_source
from tonelake.feeds import LISTENS
from tonelake.functions.times import DAY_MS
from tonelake.sources.messages import KafkaSource


@pytest.fixture
def broker(lake, tmp_path, monkeypatch) -> FakeBroker:
    monkeypatch.setenv(ROOT_ENV_VAR, lake.root)
    return FakeBroker(lake, tmp_path / "inbox")


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run(*cli_args: str):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*cli_args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run


def run_available_now(broker: FakeBroker, *cli_args: str) -> int:
    return main(
        [*cli_args, "--source", str(broker.folder), "--trigger", "available-now"]
    )


def make_listen_message(ts: int) -> dict:
    return message(
        LISTENS.topic, {"ts": ts, "userId": 1, "artist": "Ada", "song": "One"}
    )


def test_ingestion_maintenance_and_reporting_end_to_end(
    broker, lake, result_of, tmp_path
):
    for ts in (NOON_MS, NOON_MS + 1):
        broker.send(make_listen_message(ts))
        assert run_available_now(broker, "ingest") == 0
    export_dir = write_data_dir(
        tmp_path / "export", listen_events=[{"ts": NOON_MS - DAY_MS}]
    )
    assert main(["backfill", "listen_events", "--data", export_dir]) == 0
    assert main(["compact", "listen_events", "--since", "2025-10-28"]) == 0
    assert len(lake.landed(LISTENS).read().inputFiles()) == 2

    extract_df = result_of(
        "extract", "listen_events", "2025-10-27", "2025-10-28T12:00:00.001"
    )
    assert rows(extract_df.select("ts")) == [(NOON_MS - DAY_MS,), (NOON_MS,)]
    top_songs_df = result_of("run", "daily_top_songs", "--data", lake.root)
    assert rows(top_songs_df.select("artist", "plays")) == [("Ada", 2)]
    assert result_of("progress").count() == 8
    inventory_df = result_of("inventory", "--depth", "1").select("path")
    assert rows(inventory_df) == [("bronze",), ("checkpoints",), ("monitoring",)]


def test_follow_updates_views_and_show_reads_them(broker, result_of):
    broker.send(make_listen_message(NOON_MS), make_listen_message(NOON_MS))
    assert run_available_now(broker, "follow", "unique_listens", "heavy_songs") == 0
    assert result_of("show", "unique_listens").count() == 1
    assert rows(result_of("show", "heavy_songs")) == [("Ada", "One", 2, 2)]


def test_ingest_replays_from_archive(broker, lake):
    broker.send(make_listen_message(NOON_MS))
    assert run_available_now(broker, "archive") == 0
    replay_args = ["--source", f"archive:{lake.root}", "--trigger", "available-now"]
    assert main(["ingest", "--feeds", "listen_events", *replay_args]) == 0
    assert lake.landed(LISTENS).read().count() == 1


def test_topic_and_file_audits_run_against_lake(broker, lake, result_of):
    for _ in range(2):
        broker.send(make_listen_message(NOON_MS))
        assert run_available_now(broker, "ingest", "--feeds", "listen_events") == 0
    assert run_available_now(broker, "archive") == 0
    redelivered_df = result_of("run", "redelivered_messages", "--data", lake.root)
    assert rows(redelivered_df.select("n_copies")) == [(2,)]
    assert result_of("run", "stream_dedup_listens", "--data", lake.root).count() == 1
    partitions_df = result_of("run", "small_file_partitions", "--data", lake.root)
    partition_path = "/bronze/events/listen_events/date=2025-10-28/hour=12"
    assert rows(partitions_df.select("directory", "n_files")) == [(partition_path, 2)]


def test_verify_lists_hours_that_differ_from_archive(broker, result_of):
    broker.send(make_listen_message(NOON_MS))
    assert main(["verify"]) == 1
    assert run_available_now(broker, "archive") == 0
    assert rows(result_of("verify")) == [(LISTENS.topic, "2025-10-28", 12, 1, 0, False)]
    assert run_available_now(broker, "ingest") == 0
    assert rows(result_of("verify")) == []


def test_monitor_skips_messages_sent_before_first_start(broker, caplog):
    for batch_size in (5, 2):
        broker.send(*(make_listen_message(NOON_MS) for _ in range(batch_size)))
        assert run_available_now(broker, "monitor") == 0
    assert "has 2 rows" in caplog.text
    assert "has 5 rows" not in caplog.text


def test_invalid_arguments_log_error_and_exit_nonzero(spark, caplog):
    assert main(["inventory", "--lake", "/no/such/lake"]) == 1
    assert (
        main(["run", "audience_cube", "--data", "x", "--set", "cutoff=2025-01-01"]) == 1
    )
    assert (
        main(["run", "daily_top_songs", "--data", "x", "--set", "chart_length=ten"])
        == 1
    )
    assert "/no/such/lake does not exist" in caplog.text
    assert "audience_cube does not take cutoff" in caplog.text


def test_parameters_are_listed_and_passed_to_job(result_of, tmp_path, capsys):
    assert main(["jobs", "daily_top_songs"]) == 0
    assert "--set chart_length=... (default: 10)" in capsys.readouterr().out

    listens = [{"ts": NOON_MS, "artist": "Ada", "song": song} for song in "abb"]
    data_args = ["--data", write_data_dir(tmp_path, listen_events=listens)]
    top_songs_df = result_of(
        "run", "daily_top_songs", *data_args, "--set", "chart_length=1"
    )
    assert rows(top_songs_df.select("song")) == [("a",)]
    forecast_df = result_of(
        "run", "forecast_hourly_listens", *data_args, "--set", "cutoff=2025-10-28T12"
    )
    assert rows(forecast_df)[0][:2] == (NOON_MS * 1000, 3)


def test_kafka_options_are_passed_to_source(spark):
    command = "ingest --lake x --source kafka://a:1,b:2 --max-per-batch 9 --kafka client.id=a=b"
    args = build_parser().parse_args(command.split())
    assert args.trigger == "1 minute"
    assert open_source(spark, args) == KafkaSource(
        "a:1,b:2", max_messages_per_batch=9, client_settings={"client.id": "a=b"}
    )


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, description in descriptions.items():
        assert description.endswith(".")
        assert f"`{name}`" in job_docs


def test_missing_kafka_connector_logs_packages_hint(spark, lake, caplog):
    assert main(["monitor", "--lake", lake.root, "--source", "kafka://nowhere:1"]) == 1
    assert "--packages org.apache.spark:spark-sql-kafka" in caplog.text


def test_expire_drops_partitions_before_cutoff(broker, lake, result_of):
    broker.send(make_listen_message(NOON_MS - DAY_MS), make_listen_message(NOON_MS))
    assert run_available_now(broker, "ingest", "--feeds", "listen_events") == 0
    summary_df = result_of("expire", "listen_events", "--before", "2025-10-28")
    assert rows(summary_df) == [("2025-10-27", 12, 1, 1)]
    assert lake.landed(LISTENS).read().count() == 1
