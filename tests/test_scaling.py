"""Tests for cluster scalability: predicate pushdown, shuffle counts, data skew and shared scratch space."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, row_number, timestamp_micros

from tests.support import (
    create_alarms_df,
    assert_matches_sql,
    get_data_dir,
    physical_plan,
    rows,
)
from watchfloor.functions.times import DAY
from watchfloor.operators import co_firing, floods
from watchfloor.operators.chaining import aggregate_into_slots
from watchfloor.operators.gaps import alarm_gaps
from watchfloor.operators.reports import daily_verdict_counts
from watchfloor.plans import anomalies, events, events_sql, reports
from watchfloor.session import sql_settings
from watchfloor.sources.tables import bucket_by_alarm, read_table
from watchfloor.sources.workspace import (
    materialize_as_table,
    create_scratch_dir,
    get_checkpoint_dir,
)


def get_query_plan(spark, query, **options):
    return physical_plan(query(spark, get_data_dir("sf0.001"), **options))


def find_table_scan(plan, table):
    return next(line for line in plan.splitlines() if f"/{table}.parquet" in line)


def test_plan_check_rejects_unpartitioned_window(spark, only_scalable_plans):
    with pytest.raises(AssertionError):
        spark.range(9).select(row_number().over(Window.orderBy("id"))).toArrow()


@pytest.mark.parametrize(
    "query", [reports.top_sites, reports.camera_activity, anomalies.event_rates]
)
def test_scan_pushes_down_time_filters_and_prunes_columns(spark, query):
    scan = find_table_scan(get_query_plan(spark, query), "alarms")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(alarm_ts", scan)
    assert "alarm_type" not in scan


@pytest.mark.parametrize(
    ("query", "of_alarms", "of_block_summaries"),
    [
        (events.sessionize, 2, 1),
        (anomalies.event_rates, 2, 1),
        (events.recent_counts, 1, 0),
    ],
)
def test_shuffle_budget(spark, query, of_alarms, of_block_summaries):
    """Count shuffles with AQE disabled, so the plan shows which exchanges are reused rather than recomputed."""
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        exchanges = re.findall(r"- Exchange (.*)", get_query_plan(spark, query))
    assert len(exchanges) == of_alarms + of_block_summaries
    assert (
        not of_block_summaries
        or sum(
            bool(re.search("block|_groupingexpression", exchange))
            for exchange in exchanges
        )
        == of_alarms
    )


def test_bucketed_facts_join_without_a_shuffle(spark, tmp_path):
    unbucketed = {
        name: read_table(spark, get_data_dir("sf0.001"), name)
        for name in ("alarms", "dispositions")
    }
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bucketed = [
            bucket_by_alarm(
                unbucketed[name], f"bucketed_{name}", str(tmp_path / name), 8
            )
            for name in unbucketed
        ]
        assert "hashpartitioning(alarm_id" not in physical_plan(
            daily_verdict_counts(*bucketed)
        )
        assert rows(daily_verdict_counts(*bucketed)) == rows(
            daily_verdict_counts(*unbucketed.values())
        )


def test_timestamps_are_parsed_once_per_row(spark):
    assert get_query_plan(spark, events.recent_counts).count("(?!000[01]|9999)") == 1


def test_continuous_alarms_aggregate_to_one_row_per_minute(spark):
    times = spark.range(0, DAY, DAY // 1_000_000)
    alarms = times.select(
        lit("CAM-1").alias("camera_id"), timestamp_micros("id").alias("alarm_ts")
    )
    assert aggregate_into_slots(alarms, "camera_id", 60).count() == 1440


def test_skew_handling_preserves_results(
    spark, awkward_dir, only_scalable_plans, monkeypatch
):
    alarms = read_table(spark, awkward_dir, "alarms")
    expected_gaps = rows(alarm_gaps(alarms))
    monkeypatch.setattr(floods, "UNSEARCHED_BYTES", 0)
    assert not floods.has_hot_block(alarms)
    monkeypatch.setattr(floods, "FLOOD_ROWS", 3)
    assert floods.has_hot_block(alarms)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows(alarm_gaps(alarms)) == expected_gaps
        assert_matches_sql(
            events.number_events(spark, awkward_dir),
            awkward_dir,
            events_sql.LABELLED_ALARMS,
        )
        assert_matches_sql(
            events.recent_counts(spark, awkward_dir),
            awkward_dir,
            events_sql.RECENT_COUNTS,
        )


def test_site_tiling_preserves_camera_pairs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(co_firing, "CAMERAS_PER_TILE", 1)
    assert_matches_sql(
        events.co_firing_camera_pairs(spark, awkward_dir),
        awkward_dir,
        events_sql.CO_OCCURRING_CAMERA_PAIRS,
    )


def test_hot_block_detection_distinguishes_bursts_from_steady_traffic(
    spark, monkeypatch
):
    monkeypatch.setattr(floods, "FLOOD_ROWS", 1000)
    assert floods.has_hot_block(create_alarms_df(spark, {1: [0] * 3000}))
    assert not floods.has_hot_block(
        create_alarms_df(spark, {1: list(range(0, 30_000, 10))})
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(100)
    for _ in range(4):
        df = materialize_as_table(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def make_mock_session(master, configured_dir):
    """Build a mock session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    assert first != second and first.startswith(get_checkpoint_dir(spark))
