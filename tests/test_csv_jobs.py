"""Tests for the jobs and readers that take CSV input. All file contents are synthetic."""

import csv
import io
import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import DAY, timestamp_at, create_df, physical_plan, rows
from watchfloor.jobs.checksum import recent_count_checksum
from watchfloor.jobs.grouping import group_alarms
from watchfloor.jobs.review import review_anomalies
from watchfloor.operators.anomalies import (
    PRIOR_EVENTS_COL,
    RECENT_EVENTS_COL,
    ComparisonPeriods,
    daily_events_for_flagged_cameras,
    flag_anomalies,
)
from watchfloor.operators.events import sessionize
from watchfloor.session import sql_settings
from watchfloor.sources import quoted_lines
from watchfloor.sources.alarm_csv import read_alarm_csv
from watchfloor.sources.drop_folder import read_alarm_folder
from watchfloor.sources.exports import export_anomalies, read_export, write_csv
from watchfloor.sources.tables import SchemaMismatchError

HEADER = ["camera_id", "note", "alarm_type", "timestamp", "alarm_id"]
FIELDS_WITH_LINE_BREAKS = [
    '"a\r\nb"',
    '"\n\n"',
    '",""\n"",\n5"" x"',
    '"\n,"',
    '"' + "long\n" * 400 + '"',
]


def write_alarm_file(path: Path, alarms: list[tuple]) -> str:
    """Write (id, camera, seconds or timestamp string, type) tuples as CSV with reordered columns and an extra one."""
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(HEADER)
        for alarm_id, camera_id, time, alarm_type in alarms:
            writer.writerow(
                [
                    camera_id,
                    "",
                    alarm_type,
                    time if isinstance(time, str) else timestamp_at(time),
                    alarm_id,
                ]
            )
    return str(path)


def exported(export_dir: Path) -> list[list[str]]:
    """Return the latest export's header and records, parsed without Spark as an external consumer would."""
    parts = []
    for part in sorted(max(export_dir.glob("run-*")).glob("part-*.csv")):
        with part.open(newline="") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def run_grouping(spark, tmp_path, alarms, **options):
    source = write_alarm_file(tmp_path / "alarms.csv", alarms)
    return group_alarms(
        spark, source, str(tmp_path / "events"), str(tmp_path / "anomalies"), **options
    )


def test_grouping_job_writes_both_exports_and_quarantines_bad_rows(spark, tmp_path):
    alarms = [
        ("A", "CAM-2", 0.5, "person"),
        ("B", "CAM-2", 0, ""),
        ("C", "CAM-2", "2026-06-20T12:00:00", "tamper"),
    ]
    alarms += [("D", "CAM-10", -day * DAY, 'gate "B"') for day in range(1, 6)]
    ((*totals, events_dir, anomalies_dir, quarantine_dir),) = rows(
        run_grouping(spark, tmp_path, alarms)
    )
    assert totals == [7, 1, 6, 1, timestamp_at(0.5)]
    assert [
        spark.read.csv(path, header=True).count()
        for path in (events_dir, anomalies_dir, quarantine_dir)
    ] == [6, 1, 1]

    header, first, *_, last = exported(tmp_path / "events")
    assert header == [
        "event_id",
        "camera_id",
        "start",
        "end",
        "alarm_count",
        "alarm_types",
    ]
    assert first == [
        "EVT-000001",
        "CAM-10",
        "2026-06-15T12:00:00Z",
        "2026-06-15T12:00:00Z",
        "1",
        'gate "B"',
    ]
    assert last == [
        "EVT-000006",
        "CAM-2",
        "2026-06-20T12:00:00Z",
        "2026-06-20T12:00:00.500000Z",
        "2",
        ",person",
    ]
    assert exported(tmp_path / "anomalies")[1:] == [
        ["CAM-10", "0", "5", "0.0000", "0.7143", "", "new_spike"]
    ]
    assert exported(tmp_path / "events-quarantine")[1:] == [
        [
            "C",
            "2026-06-20T12:00:00",
            "CAM-2",
            "tamper",
            "naive_timestamp",
            f"file:{tmp_path}/alarms.csv",
            "4",
            "",
        ]
    ]


def test_rerun_replaces_exports(spark, tmp_path):
    alarms = [(n, "CAM-1", n * 100, "motion") for n in range(5)]
    run_grouping(spark, tmp_path, alarms)
    assert len(exported(tmp_path / "anomalies")) == 2
    run_grouping(spark, tmp_path, alarms, gap_seconds=100)
    assert (
        len(exported(tmp_path / "events")),
        len(exported(tmp_path / "anomalies")),
    ) == (2, 1)


@pytest.mark.parametrize("gap", [0, 1, 9, 10, 60])
def test_event_export_ids_and_order_match_sequential_reference(spark, tmp_path, gap):
    rng, events = Random(gap), []
    alarms = [
        (n, f"CAM-{rng.randrange(12)}", rng.randrange(2_000), "motion")
        for n in range(900)
    ]
    for camera, second in sorted(alarm[1:3] for alarm in alarms):
        if not events or events[-1][0] != camera or second - events[-1][-1] > gap:
            events.append([camera])
        events[-1].append(second)
    expected = [
        [
            f"EVT-{rank:06d}",
            camera,
            *(f"{timestamp_at(seconds[index]):%FT%TZ}" for index in (0, -1)),
            str(len(seconds)),
            "motion",
        ]
        for rank, (camera, *seconds) in enumerate(events, 1)
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, settings):
        run_grouping(spark, tmp_path, alarms, gap_seconds=gap)
    assert len(list((tmp_path / "events").glob("run-*/part-*"))) > 1
    assert exported(tmp_path / "events")[1:] == expected


def test_review_counts_daily_events_for_flagged_cameras_up_to_latest_alarm(
    spark, tmp_path
):
    seconds = [-37 * DAY - 100, -37 * DAY, -7 * DAY, -DAY - 100, -DAY, -100, 0]
    source = write_alarm_file(
        tmp_path / "alarms.csv",
        [*((n, "", n, "motion") for n in seconds), (1, "CAM-1", -5, "")],
    )
    daily_rows = rows(
        review_anomalies(
            spark, source, str(tmp_path / "events"), str(tmp_path / "anomalies")
        )
    )
    counts = {1: 1, 31: 1, 36: 1, 37: 3}
    reason = "recent_rate_at_least_2x_prior"
    periods = [("prior", 1 / 30)] * 30 + [("recent", 5 / 7)] * 7
    assert daily_rows == [
        (
            "",
            day,
            timestamp_at((day - 38) * DAY),
            period,
            counts.get(day, 0),
            rate,
            reason,
        )
        for day, (period, rate) in enumerate(periods, 1)
    ]


def test_review_scans_event_export_once_and_ends_at_global_latest_alarm(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(0))
    captured_plans = []
    original_first = df_class.first
    monkeypatch.setattr(
        df_class,
        "first",
        lambda df: captured_plans.append(physical_plan(df)) or original_first(df),
    )
    alarms = [("A", None, -day * DAY, None) for day in range(1, 6)] * 2
    alarms += [("B", "CAM-1", 0, "motion"), ("C", "CAM-1", 30.000001, "motion")]
    source = write_alarm_file(
        tmp_path / "alarms.csv", [*alarms, ("D", None, "2027-01-01T00:00:00", "motion")]
    )
    daily_df = review_anomalies(
        spark, source, str(tmp_path / "events"), str(tmp_path / "anomalies")
    )
    assert (
        len(
            re.findall(
                r"FileScan csv .*/events/run-",
                "".join([*captured_plans, physical_plan(daily_df)]),
            )
        )
        == 1
    )
    assert rows(daily_df, "camera_id", "day_start", "event_count") == [
        ("", timestamp_at((day - 38) * DAY + 30.000001), int(32 <= day <= 36))
        for day in range(1, 38)
    ]

    typed_rows = [
        (camera or "", timestamp_at(seconds), "motion")
        for _, camera, seconds, _ in alarms
    ]
    events_df = sessionize(
        create_df(
            spark, "camera_id string, alarm_ts timestamp, alarm_type string", typed_rows
        )
    )
    flagged_df = create_df(
        spark, "camera_id string, reason string", [("", "new_spike")]
    )
    assert rows(daily_events_for_flagged_cameras(events_df, flagged_df)) == rows(
        daily_df
    )


def test_review_scans_each_export_once_and_shuffles_only_camera_level_rows(
    spark, tmp_path
):
    source = write_alarm_file(
        tmp_path / "alarms.csv",
        [("A", "CAM-1", -day * DAY, "motion") for day in range(5)],
    )
    daily_df = review_anomalies(
        spark, source, str(tmp_path / "events"), str(tmp_path / "anomalies")
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(daily_df)
    assert sorted(re.findall(r"FileScan csv .*/(events|anomalies)/run-", plan)) == [
        "anomalies",
        "events",
    ]
    assert re.findall(r"Exchange .*\n\W*(\w+)", plan) == ["Project", "HashAggregate"]
    assert plan.count("(?!000[01]|9999)") == 1


def test_daily_events_handle_null_duplicate_and_inactive_cameras(spark):
    starts = [
        ("", 0),
        ("", 0),
        ("", -DAY),
        ("", -3 * DAY),
        ("", -3 * DAY - 1),
        (None, 0),
        ("unflagged", 0),
    ]
    records = [
        *(
            (camera, timestamp_at(second), timestamp_at(second))
            for camera, second in starts
        ),
        ("", None, None),
    ]
    events_df = create_df(
        spark, "camera_id string, start_ts timestamp, end_ts timestamp", records
    )
    cameras = [(None, "a"), ("", None), ("", "b"), ("", "b"), ("silent", "c")]
    flagged_df = create_df(spark, "camera_id string, reason string", cameras)
    periods = ComparisonPeriods(recent_days=1, prior_days=2)
    expected_days = [(1, "prior", 1, 0.5), (2, "prior", 0, 0.5), (3, "recent", 3, 3.0)]
    assert Counter(
        rows(daily_events_for_flagged_cameras(events_df, flagged_df, periods))
    ) == Counter(
        (
            camera,
            day,
            timestamp_at((day - 4) * DAY),
            period,
            *(metrics if camera == "" else (0, 0.0)),
            reason,
        )
        for camera, reason in cameras
        for day, period, *metrics in expected_days
    )
    no_events_df = daily_events_for_flagged_cameras(
        events_df.limit(0), flagged_df, periods
    )
    assert (
        rows(no_events_df, "day_start", "event_count", "period_daily_rate")
        == [(None, 0, 0.0)] * 15
    )
    assert not rows(
        daily_events_for_flagged_cameras(events_df, flagged_df.limit(0), periods)
    )


def test_review_is_empty_without_timezone_aware_timestamps(spark, tmp_path):
    source = write_alarm_file(tmp_path / "alarms.csv", [("A", "CAM-1", "", "motion")])
    assert not rows(
        review_anomalies(
            spark, source, str(tmp_path / "events"), str(tmp_path / "anomalies")
        )
    )


def test_strict_mode_reports_invalid_timestamp_and_writes_nothing(spark, tmp_path):
    with pytest.raises(
        PySparkException, match="alarms.csv, line 3: bad_timestamp: 'yesterday'"
    ):
        run_grouping(
            spark,
            tmp_path,
            [("A", "CAM-1", 0, "motion"), ("B", "CAM-1", "yesterday", "motion")],
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["alarms.csv"]


def test_failed_write_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        write_csv(spark.range(5).selectExpr("1 div (id - 3) AS id"), str(tmp_path))
    assert rows(read_export(spark, str(tmp_path), "id bigint")) == [(0,)]
    write_csv(spark.range(7, 8), str(tmp_path))
    assert rows(read_export(spark, str(tmp_path), "id bigint")) == [(7,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_schema_error_reports_missing_column(spark, tmp_path):
    (tmp_path / "alarms.csv").write_text("alarm_id,Timestamp,camera_id,alarm_type\n")
    with pytest.raises(SchemaMismatchError, match="lacks timestamp"):
        read_alarm_csv(spark, str(tmp_path))


def test_export_round_trips_edge_case_strings(spark, tmp_path):
    records = [
        (text, text)
        for text in [*EDGE_CASE_STRINGS, "", "\r", "ends\r", "\n", "\t", "x" * 100_000]
    ]
    write_csv(create_df(spark, "first string, last string", records), str(tmp_path))
    assert rows(
        read_export(spark, str(tmp_path), "first string, last string")
    ) == sorted(records)
    assert sorted(map(tuple, exported(tmp_path)[1:])) == sorted(records)


def test_exported_ratio_rounds_half_to_even(spark, tmp_path):
    counts_df = create_df(
        spark,
        f"camera_id string, {PRIOR_EVENTS_COL} bigint, {RECENT_EVENTS_COL} bigint",
        [("b", 192, 7), ("a", 1, 70_000)],
    )
    export_anomalies(
        flag_anomalies(ComparisonPeriods().with_rates(counts_df)), str(tmp_path)
    )
    assert [record[5] for record in exported(tmp_path)[1:]] == ["300000.0000", "0.1562"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (4, 1, 3)),
        ({"limit": 4}, (3, 1, 3)),
        ({"limit": 99}, (4, 1, 3)),
        ({"window_seconds": 9.5}, (4, 1, 0)),
    ],
)
def test_checksum_uses_last_record_per_alarm_id(spark, tmp_path, options, expected):
    write_alarm_file(
        tmp_path / "1.csv", [("A", "CAM-1", 10, ""), ("X", "CAM-1", "never", "")]
    )
    write_alarm_file(
        tmp_path / "2.csv",
        [("B", "CAM-1", 20, ""), ("C", "CAM-1", 30, ""), ("C", "CAM-1", 0, "")],
    )
    assert rows(recent_count_checksum(spark, str(tmp_path), **options)) == [expected]


@pytest.mark.parametrize("options", [{"limit": -1}, {"window_seconds": -0.5}])
def test_checksum_rejects_negative_options(spark, tmp_path, options):
    with pytest.raises(ValueError, match="must not be negative"):
        recent_count_checksum(spark, str(tmp_path), **options)


def test_multiline_csv_is_read_in_parallel_and_preserves_order(spark, tmp_path):
    alarm_types = ["motion"] * 150 + ["two\nlines"] + ["motion"] * 150
    path = write_alarm_file(
        tmp_path / "alarms.csv",
        [(n, "CAM-1", n, alarm_type) for n, alarm_type in enumerate(alarm_types)],
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        records_df = read_alarm_csv(spark, path)
        assert records_df.rdd.getNumPartitions() > 5
        actual = rows(records_df, "line_no", "alarm_id", "alarm_type")
    assert actual == [
        (n + 2 + (n > 150), str(n), alarm_type)
        for n, alarm_type in enumerate(alarm_types)
    ]


@pytest.mark.parametrize("split_bytes", [700, 2**27])
@pytest.mark.parametrize("broken", [[], FIELDS_WITH_LINE_BREAKS])
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, broken
):
    rng, expected = Random(1), []
    fields = [
        "",
        " ",
        "x",
        "é😀",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '5" pipe',
        "back\\",
    ] * 9 + broken
    headers = {
        "a.csv": "\ufeffalarm_id,timestamp,camera_id,alarm_type\n",
        "b.csv": '\r\n"alarm_id",timestamp,camera_id,alarm_type\r\n',
    }
    for name, header in headers.items():
        records = (
            ",".join(rng.choices(fields, k=rng.randint(1, 5))) for _ in range(120)
        )
        body = (
            "".join(
                record + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
                for record in records
            )
            + "last"
        )
        (tmp_path / name).write_bytes((header + body).encode())
        parsed = filter(None, csv.reader(io.StringIO(body, newline="")))
        expected += [
            tuple(field or None for field in [*record, "", "", ""][:4])
            for record in parsed
        ]
    monkeypatch.setattr(quoted_lines, "_BLOCK_BITS", 3)
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert [
            row[2:] for row in rows(read_alarm_csv(spark, str(tmp_path)))
        ] == expected


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    write_alarm_file(tmp_path / "1.csv", [])
    (tmp_path / "2.csv").write_text("alarm_id,timestamp,camera_id,alarm_type\n")
    with pytest.raises(SchemaMismatchError, match="different headers"):
        read_alarm_csv(spark, str(tmp_path))


def test_drop_folder_resolves_columns_from_each_file_header(spark, tmp_path):
    write_alarm_file(tmp_path / "north gate+1.csv", [("A", "CAM-1", 0, "cr\r\nlf")])
    (tmp_path / "short.csv").write_text(
        "alarm_id,timestamp,camera_id,alarm_type\nB,soon\n"
    )
    (tmp_path / "other.csv").write_text(
        "alarm_id,time,camera_id\nC,2026-06-20T12:00Z,CAM-1\n"
    )
    alarms_df, unreadable_df = read_alarm_folder(spark, str(tmp_path))
    assert rows(alarms_df.drop("delivered_at")) == [
        ("north gate+1.csv", "A", "CAM-1", "cr\r\nlf", timestamp_at(0)),
        ("short.csv", "B", "", "", None),
    ]
    assert rows(unreadable_df) == [
        ("other.csv", "missing_column", ["timestamp", "alarm_type"])
    ]


def test_drop_folder_reads_hidden_files_and_reports_empty_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv"):
        write_alarm_file(tmp_path / name, [("A", "CAM-1", 0, "motion")])
    for name in ("nothing.csv", "_nothing.csv"):
        (tmp_path / name).touch()
    alarms_df, unreadable_df = read_alarm_folder(spark, str(tmp_path))
    assert rows(alarms_df, "file_name") == [(".c.csv",), ("_b.csv",), ("a.csv",)]
    assert rows(unreadable_df, "file_name", "verdict") == [
        ("_nothing.csv", "empty"),
        ("nothing.csv", "empty"),
    ]
    assert len(list(tmp_path.iterdir())) == 5
