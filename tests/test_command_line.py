"""Tests that each CLI subcommand runs its job with the given options."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    timestamp_at,
    get_data_dir,
    make_payload,
    rows,
    make_write_request,
    write_tables,
)
from watchfloor import cli
from watchfloor.sources.exports import read_snapshot
from watchfloor.sources.tables import read_tables
from watchfloor.streaming.live_reports import TopSitesStream


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def alarm_csv(tmp_path):
    """Write a CSV of 100 alarms from one camera, one second apart, and return its path."""
    lines = [f"ALM-{n},{timestamp_at(n)},CAM-1,motion" for n in range(100)]
    (tmp_path / "alarms.csv").write_text(
        "\n".join(["alarm_id,timestamp,camera_id,alarm_type", *lines])
    )
    return tmp_path / "alarms.csv"


def test_group_alarms(run, alarm_csv, tmp_path):
    output = run(
        "group-alarms",
        alarm_csv,
        tmp_path / "events",
        tmp_path / "anomalies",
        "--gap-seconds",
        0,
    )
    assert "|100|0|100|1|" in output


def test_screen_csv(run, alarm_csv, tmp_path):
    alarm_csv.write_text(alarm_csv.read_text().replace("ALM-7,", '"ALM-7,'))
    output = run("screen-csv", alarm_csv, tmp_path / "records", "--max-field", 500)
    assert "|oversized_field|1|1|" in output and "|NULL|99|99|" in output


def test_checksum(run, alarm_csv):
    assert "|78|0|77|" in run(
        "checksum", alarm_csv, "--window-seconds", 1.5, "--limit", 78
    )


def test_store_backfill_ingest_and_queries(run, alarm_csv, tmp_path):
    invalid_request = make_write_request(2, make_payload("ALM-501", timestamp="soon"))
    write_tables(
        tmp_path,
        api_requests=[
            make_write_request(
                1, [make_payload("ALM-99", -5), make_payload("ALM-500", 500)]
            ),
            invalid_request,
        ],
    )
    run("backfill", alarm_csv, tmp_path / "store", "2026-06-21")
    assert "|accepted|1|2|" in run(
        "ingest", tmp_path / "api_requests.parquet", tmp_path / "store"
    )
    output = run("recent", tmp_path / "store", "CAM-1", "--limit", 2)
    assert output.count("ALM-") == 2 and output.index("ALM-98") < output.index(
        "ALM-500"
    )
    assert (
        run("lookup", tmp_path / "store", "ALM-7", "ALM-500", "ALM-501").count("ALM-")
        == 2
    )
    assert "|ALM-501|1|" in run("lost", tmp_path / "store")


def test_archive_load_retention_check_and_search(run, tmp_path):
    data_dir = write_tables(
        tmp_path,
        alarms=[(1, 1, timestamp_at(0), "motion")],
        dispositions=[(1, 1, "ignored", 1, timestamp_at(0), None)],
    )
    assert "|2026-06-01|1|true|" in run(
        "archive", data_dir, tmp_path / "archive", "2028-06-01"
    )
    assert "|ignored|" in run(
        "search",
        tmp_path / "archive",
        1,
        "2026-06-20",
        "2026-06-21",
        "--outcome",
        "ignored",
    )


def test_ingest_accepts_json_lines_request_log(run, tmp_path):
    request = {
        "request_id": 1,
        "received_at": timestamp_at(0).isoformat(),
        "path": "/alarms",
        "body": json.dumps(make_payload("A")),
    }
    (tmp_path / "log.jsonl").write_text(json.dumps(request))
    assert "|accepted|1|1|" in run(
        "ingest", tmp_path / "log.jsonl", tmp_path / "store", "--log-format", "json"
    )


def test_sql_file_can_query_tables(run, tmp_path):
    (tmp_path / "report.sql").write_text("SELECT count(*) FROM cameras;")
    assert "|12|" in run("sql", get_data_dir("sf0.001"), tmp_path / "report.sql")


def test_query_saves_its_result(spark, run, tmp_path):
    assert "|12|" in run(
        "query", "camera_activity", get_data_dir("sf0.001"), "--output", tmp_path
    )
    assert read_snapshot(spark, str(tmp_path)).count() == 12


def test_stream_processes_available_input_files(spark, run, tmp_path, awkward_dir):
    (tmp_path / "alarms").mkdir()
    pq.write_table(
        create_arrow_table("alarms", [(1, 1, timestamp_at(0), "motion")]),
        tmp_path / "alarms" / "first.parquet",
    )
    with pytest.raises(ValueError, match="cameras and sites"):
        run("stream", "top-sites", tmp_path, tmp_path / "job", "--once")
    run(
        "stream",
        "top-sites",
        tmp_path,
        tmp_path / "job",
        "--once",
        "--data-dir",
        awkward_dir,
    )
    job = TopSitesStream(
        spark,
        str(tmp_path / "job"),
        *read_tables(spark, awkward_dir, "cameras", "sites"),
    )
    assert rows(job.boards(), "site_id", "alarm_count") == [(1, 1)]
