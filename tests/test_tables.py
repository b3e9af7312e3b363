"""Tests for schema validation, versioned tables and table maintenance jobs."""

from datetime import date, datetime, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    create_alarms_df,
    create_arrow_table,
    timestamp_at,
    get_data_dir,
    create_df,
    rows,
    write_tables,
)
from watchfloor.jobs import archiving
from watchfloor.jobs.disposition_load import DispositionTable
from watchfloor.jobs.event_table import EventTable
from watchfloor.jobs.snapshots import snapshot_reports
from watchfloor.operators.events import sessionize
from watchfloor.sources.archive import MonthlyArchive, WorkingArchive
from watchfloor.sources.exports import read_snapshot
from watchfloor.sources.tables import SchemaMismatchError, register_tables
from watchfloor.sources.versioned import BatchLog, KeyedTable

KEY_VALUE_SCHEMA = "key int, value bigint"


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def create_history_df(spark, *timestamps):
    records = [
        (n, n, 1, ts, "ignored", 1, ts, None, ts)
        for n, ts in enumerate(timestamps, 100)
    ]
    return create_df(spark, "disposition_history", records)


def test_registered_tables_are_queryable_and_accept_narrower_id_types(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    int_id_table = create_arrow_table(
        "alarm_id bigint, camera_id int, alarm_ts timestamp, alarm_type string",
        [(1, 7, timestamp_at(0), "x")],
    )
    pq.write_table(int_id_table, tmp_path / "alarms.parquet")
    register_tables(spark, data_dir)
    assert rows(
        spark.sql("SELECT camera_id FROM alarms ANTI JOIN cameras USING (camera_id)")
    ) == [(7,)]


def test_missing_and_mistyped_columns_raise_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_table = create_arrow_table(
        "alarm_id string, camera_id bigint, alarm_ts timestamp", []
    )
    pq.write_table(invalid_table, tmp_path / "alarms.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="alarm_id is string, not bigint; column alarm_type is missing",
    ):
        register_tables(spark, data_dir)


def test_batch_log_reads_only_last_committed_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in (1, 2, 3):
        log.write(0, create_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    (Path(log.folders()[0]) / "_SUCCESS").unlink()
    assert rows(log.read()) == [(1, 2, 0)]


@pytest.mark.parametrize(
    ("untouched_keys", "compacted_into"), [(0, "snapshots"), (30_000, "digests")]
)
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, untouched_keys, compacted_into
):
    rng = Random(5)
    expected_states = [{key: -key for key in range(12 + untouched_keys)}]
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.replace(0, create_df(spark, KEY_VALUE_SCHEMA, expected_states[0].items()))
    for version in range(1, 8):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        table.upsert(
            version, create_df(spark, f"{KEY_VALUE_SCHEMA}, deleted boolean", changes)
        )
        merged = {
            **expected_states[-1],
            **{key: None if deleted else value for key, value, deleted in changes},
        }
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    assert [
        dict(rows(table.read(version), "key", "value")) for version in range(8)
    ] == expected_states
    for column, values in (
        ("key", [1, 5, 7]),
        ("value", [3, 6, -2]),
        ("key", range(5, 200)),
    ):
        matched_df = table.matching(
            create_df(
                spark, KEY_VALUE_SCHEMA, [(value, value) for value in values]
            ).select(column),
            version=6,
        )
        assert rows(matched_df) == rows(table.read(6).filter(col(column).isin(*values)))
    assert getattr(table, compacted_into).last_batch() > 3
    superseded = table.superseded_folders()
    assert superseded and not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_adding_the_same_batch_twice_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1)
    for version, increments in [(0, [(1, 5), (2, 1)]), (1, [(1, 2)]), (1, [(1, 2)])]:
        table.add(version, create_df(spark, KEY_VALUE_SCHEMA, increments))
    assert rows(table.read(), "key", "value") == [(1, 7), (2, 1)]


def test_late_alarms_extend_and_merge_stored_events(spark, tmp_path):
    def create_alarms(*seconds):
        return create_alarms_df(spark, {1: list(seconds)}).withColumn(
            "camera_id", lit("CAM-1")
        )

    batches = [(0, 120, 1000, 5000), (940, 3000), (60, 3000)]
    table = EventTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 2):
        table.merge(batch_id, create_alarms(*batches[batch_id]))
    expected_df = sessionize(create_alarms(*sum(batches, ())))
    assert rows(table.events(), *expected_df.columns) == rows(expected_df)
    assert rows(table.events(), "start_ts", "added_alarms", "stored_events") == [
        (timestamp_at(0), 1, 2),
        (timestamp_at(940), 0, 1),
        (timestamp_at(3000), 1, 1),
        (timestamp_at(5000), 0, 1),
    ]


def test_late_alarm_merges_into_event_started_days_earlier(spark, tmp_path):
    def create_alarms(*hours):
        return create_alarms_df(spark, {1: [hour * 3600 for hour in hours]}).withColumn(
            "camera_id", lit("CAM-1")
        )

    batches = [
        (*range(0, 100), *range(1000, 9000, 100)),
        (100, *range(1001, 9000, 100)),
        (50, -1),
    ]
    table = EventTable(spark, str(tmp_path), gap_seconds=3600)
    for batch_id, hours in enumerate(batches):
        table.merge(batch_id, create_alarms(*hours))
    expected_df = sessionize(create_alarms(*sum(batches, ())), 3600)
    assert rows(table.events(), *expected_df.columns) == rows(expected_df)


def test_feed_load_is_idempotent_and_incremental(spark, tmp_path):
    def create_feed(*messages):
        return create_df(
            spark,
            "disposition_feed",
            [
                (n, timestamp_at(n), *ids, "ignored", 1, timestamp_at(0), None)
                for n, *ids in messages
            ],
        )

    alarms = create_alarms_df(spark, {1: [0, 0, 0]})
    table = DispositionTable(spark, str(tmp_path))
    table.create_if_missing(
        create_df(spark, "dispositions", [(10, 1, "ignored", 1, timestamp_at(0), None)])
    )
    first_batch = [(1, 11, 2), (1, 11, 2), (2, 12, 1), (3, 13, 99)]
    table.load(create_feed(*first_batch), alarms)
    table.load(create_feed(*first_batch, (4, 12, 3)), alarms)
    assert rows(table.dispositions(), "disposition_id", "alarm_id") == [
        (10, 1),
        (11, 2),
    ]
    quarantined = rows(table.quarantine(), "message_id", "verdict")
    assert quarantined == [(2, "duplicate"), (3, "unknown_alarm"), (4, "duplicate")]


def test_archiving_resumes_partial_run_without_rewriting_other_partitions(
    spark, tmp_path
):
    archive = MonthlyArchive(spark, str(tmp_path / "archive"))
    quarantine_path = str(tmp_path / "quarantine")
    archive.append(create_history_df(spark, utc(2025, 1, 31)))
    old_files = archive.read().inputFiles()
    outcomes = [(1, "ignored"), (2, "true_alarm"), (3, "dispatched"), (4, "ignored")]
    dispositions = [
        (n, n, outcome, 1, timestamp_at(0), None) for n, outcome in outcomes
    ]
    for batch in (dispositions[:1], dispositions, dispositions):
        alarms = create_alarms_df(spark, {1: [0, 0, 0]})
        archiving.archive_dispositions(
            archive,
            create_df(spark, "dispositions", batch),
            alarms,
            timestamp_at(9),
            quarantine_path,
        )
    assert rows(archive.read([date(2026, 6, 1)]), "alarm_id", "created_at") == [
        (1, timestamp_at(9)),
        (2, timestamp_at(9)),
    ]
    assert archive.read([date(2025, 1, 1)]).inputFiles() == old_files
    assert rows(read_snapshot(spark, quarantine_path), "alarm_id", "reason") == [
        (3, "bad_outcome"),
        (4, "unknown_alarm"),
    ]


def test_searches_prune_monthly_partitions(spark):
    timestamps = [utc(2025, month, 1) for month in (1, 2, 3, 4)]
    archive = WorkingArchive(create_history_df(spark, *timestamps))
    camera_result = archiving.search_camera(
        archive, 1, timestamps[1], timestamps[2], "ignored"
    )
    batch_result = archiving.search_batch(
        archive,
        create_df(
            spark, "history_lookups", [(1, 1, timestamps[1], timestamps[2], None)]
        ),
    )
    for result in (camera_result, batch_result):
        assert rows(result, "alarm_ts") == [(timestamps[1],)]
        assert {Path(file).parent.name for file in result.inputFiles()} == {
            "alarm_month=2025-02-01"
        }
    assert archiving.search_camera(
        archive, 1, timestamps[0], timestamps[3], "true_alarm"
    ).isEmpty()


def test_retention_drops_whole_partitions_and_is_idempotent(spark):
    archive = WorkingArchive(
        create_history_df(
            spark,
            utc(2024, 6, 30, 23, 59, 59, 999999),
            utc(2024, 7, 1),
            utc(2027, 1, 1),
        )
    )
    expired_month, *retained_months = archive.months()
    retained_files = sorted(archive.read(retained_months).inputFiles())
    assert archiving.list_expired_partitions(archive, "2026-06-15") == [
        archive.month_folder(expired_month)
    ]
    expected_retained = [(month, "kept", 1, 1) for month in retained_months]
    assert rows(archiving.drop_expired_partitions(archive, "2026-06-15")) == [
        (expired_month, "dropped", 1, 0),
        *expected_retained,
    ]
    assert (
        rows(archiving.drop_expired_partitions(archive, "2026-06-15"))
        == expected_retained
    )
    assert sorted(archive.read().inputFiles()) == retained_files


def test_snapshots_are_replaced_by_a_rerun(spark, tmp_path, empty_dir):
    assert max(
        rows(
            snapshot_reports(spark, get_data_dir("sf0.001"), str(tmp_path)), "row_count"
        )
    ) > (0,)
    assert (
        rows(snapshot_reports(spark, empty_dir, str(tmp_path)), "row_count")
        == [(0,)] * 5
    )
