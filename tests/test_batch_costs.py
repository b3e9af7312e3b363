"""Tests that batch cost scales with batch size rather than table size, and that session state is preserved."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.support import (
    create_alarms_df,
    timestamp_at,
    get_data_dir,
    create_df,
    collect_ordered,
    make_payload,
    physical_plan,
    rows,
    make_write_request,
)
from watchfloor.jobs.event_table import EventTable
from watchfloor.jobs.ingestion import AlarmStore, LatestAlarmsCache
from watchfloor.operators.events import numbered_events
from watchfloor.operators.trailing import trailing_counts
from watchfloor.plans import reports
from watchfloor.session import sql_settings
from watchfloor.sources import versioned
from watchfloor.sources.csv_records import read_csv
from watchfloor.sources.exports import write_snapshot
from watchfloor.sources.files import finished_subfolders

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every saved or checkpointed DataFrame, with auto-broadcast disabled."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(instance, *args, **kwargs):
            captured_plans.append(physical_plan(get_df(instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        with_plan_capture(DataFrameWriter.save, lambda writer: writer._df),
    )
    with sql_settings(spark, NO_BROADCAST_CONF):
        yield captured_plans


def get_downstream_operators(lines, line_index):
    """Yield the names of the operators downstream of the given plan line, nearest first."""
    depth = re.search(r"\w", lines[line_index]).start()
    for line in reversed(lines[:line_index]):
        if (name_match := re.search(r"\w+", line)).start() < depth:
            depth = name_match.start()
            yield name_match[0]


def assert_filtered_before_shuffle(plans, table_path):
    """Assert that each scan of the table pushes down a value filter and feeds a broadcast join before any exchange."""
    scans = [
        (lines, n)
        for lines in map(str.splitlines, plans)
        for n, line in enumerate(lines)
        if table_path in line
    ]
    assert scans
    for lines, line_index in scans:
        assert re.search(
            r"PushedFilters: \[.*(In|EqualTo|GreaterThanOrEqual)\(", lines[line_index]
        )
        first_join_or_exchange = next(
            op
            for op in get_downstream_operators(lines, line_index)
            if re.search("Exchange|Join", op)
        )
        assert first_join_or_exchange == "BroadcastHashJoin"


def create_request_log(spark, request_id, *payloads):
    return create_df(
        spark, "api_requests", [make_write_request(request_id, list(payloads))]
    )


def test_cache_refresh_reads_only_affected_cameras(spark, tmp_path, plans):
    alarms_df = create_df(
        spark,
        "alarm_events",
        [
            (f"A{n}", f"CAM-{n % 9}", timestamp_at(n), "motion", None, timestamp_at(0))
            for n in range(90)
        ],
    )
    cache = LatestAlarmsCache(
        AlarmStore(spark, str(tmp_path)).create_if_missing(alarms_df), size=1
    )
    cache.refresh()
    cache.store.ingest(create_request_log(spark, 1, make_payload("A89", -1, "CAM-0")))
    plans.clear()
    cache.refresh()
    assert_filtered_before_shuffle(plans, "/alarms/snapshots/")
    assert_filtered_before_shuffle(plans, "/newest_1/snapshots/")
    assert rows(cache.entries().filter("camera_id = 'CAM-8'"), "alarm_id") == [("A80",)]


def test_merging_alarms_reads_only_affected_days(spark, tmp_path, plans):
    table = EventTable(spark, str(tmp_path))
    for batch_id in range(2):
        table.merge(
            batch_id,
            create_alarms_df(spark, {1: [batch_id]}).withColumn(
                "camera_id", lit("CAM-1")
            ),
        )
    assert_filtered_before_shuffle(plans, "/snapshots/")
    assert re.search(r"BroadcastHashJoin \[camera_id#\d+, day#\d+\]", plans[-1])


def test_event_numbering_sessionizes_each_block_once_before_sorting(spark, plans):
    events_df = numbered_events(create_alarms_df(spark, {1: [0, 30, 500], 2: [10]}))
    assert collect_ordered(events_df, "event_id", "alarm_count") == [
        ("EVT-000001", 2),
        ("EVT-000002", 1),
        ("EVT-000003", 1),
    ]
    block_shuffle_pattern = r"Exchange hashpartitioning\(camera_id#\w+, block#"
    (sessionization_plan,) = [
        plan for plan in plans for _ in re.findall(block_shuffle_pattern, plan)
    ]
    # A range-partitioned sort samples its input first, so the upstream stage would run twice.
    assert "rangepartitioning" not in sessionization_plan


def test_lines_near_open_quote_are_parsed_in_one_pass_and_joined_without_shuffle(
    spark, tmp_path, plans
):
    # The unbalanced quotes are synthetic test data.
    (tmp_path / "alarms.csv").write_text('a,b\n1,"two\nlines"\n2,\n3,"runs away\n4,\n')
    records_df = read_csv(spark, str(tmp_path), {"a": "a"}).rows
    plan_text = "".join([*plans, physical_plan(records_df)])
    assert rows(records_df, "line_no", "line_count", "a") == [
        (2, 2, "1"),
        (4, 1, "2"),
        (5, 1, None),
        (6, 1, "4"),
    ]
    # Three full scans: to summarize the splits, select lines near an open quote and output the records.
    assert len(re.findall(r"FileScan parquet \[[^]]*\bplace#", plan_text)) == 3
    # Two scans of the selected lines: to track quote state and assemble the records those quotes open.
    assert len(re.findall(r"Scan ExistingRDD\[uri#[^]]*\bis_blank#", plan_text)) == 2
    assert not re.search(r"SortMergeJoin .*line_no", plan_text)


def test_load_lists_each_log_directory_once(spark, tmp_path, monkeypatch):
    cache = LatestAlarmsCache(AlarmStore(spark, str(tmp_path)), 2)
    listing_counts = Counter()

    def track_listing(session, folder):
        listing_counts[folder] += 1
        return finished_subfolders(session, folder)

    monkeypatch.setattr(versioned, "finished_subfolders", track_listing)
    for request_id in (1, 2):
        listing_counts.clear()
        with versioned.listing_once(str(tmp_path)):
            cache.store.ingest(
                create_request_log(spark, request_id, make_payload("A", request_id))
            )
            cache.refresh()
        assert set(listing_counts.values()) == {1}
    assert rows(cache.entries(), "event_ts") == [(timestamp_at(2),)]


def test_camera_activity_applies_bloom_filter_to_dispositions(spark):
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with sql_settings(spark, NO_BROADCAST_CONF | bloom_filter_conf):
        assert "might_contain" in physical_plan(
            reports.camera_activity(spark, get_data_dir("sf0.001"))
        )


def test_rolling_rates_are_sorted_across_partitions(spark):
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with sql_settings(spark, NO_BROADCAST_CONF | multi_partition_conf):
        keys = collect_ordered(
            reports.rolling_false_alarm_rate(spark, get_data_dir("sf0.01")),
            "camera_id",
            "alarm_date",
        )
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("flooded", [False, True])
def test_both_trailing_count_strategies_keep_null_camera_rows(spark, flooded):
    alarms_df = create_alarms_df(spark, {None: [0, 30, 4000], 1: [10]})
    counts_df = trailing_counts(
        alarms_df, {"minute": 60, "day": 86400}, flooded=flooded
    )
    assert rows(counts_df, "alarm_id", "minute", "day") == [
        (1, 0, 0),
        (2, 1, 1),
        (3, 0, 2),
        (4, 0, 0),
    ]


def test_write_snapshot_preserves_session_config(spark, tmp_path):
    with sql_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        original_conf = spark.conf.getAll
        write_snapshot(create_alarms_df(spark, {1: [0]}), str(tmp_path))
        assert spark.conf.getAll == original_conf
