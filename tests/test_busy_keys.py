"""Tests for skewed joins to tables too large to broadcast, where one camera has a third of the alarms."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import (
    assert_query_matches_sql,
    get_data_dir,
    create_df,
    physical_plan,
    rows,
)
from watchfloor.operators import busy_keys
from watchfloor.operators.busy_keys import salted_join
from watchfloor.plans import archive, models, reports, reports_sql
from watchfloor.session import SHUFFLE_PARTITIONS_KEY, sql_settings
from watchfloor.sources.tables import read_tables


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    camera_ids = [1] * 40 + [2] * 30 + [None] * 20 + [3, 4, 5]
    records = [*enumerate(camera_ids), (None, 1), (0, 1), (0, 1)]
    alarms_df = create_df(spark, "alarm_id long, camera_id long", records)
    names_df = create_df(
        spark,
        "camera_id long, name string",
        [(1, "a"), (1, "b"), (3, None), (None, "c"), (9, "d")],
    )
    actual_df = salted_join(alarms_df, names_df, "camera_id", "alarm_id", how)
    expected_df = alarms_df.join(names_df, "camera_id", how)
    assert actual_df.columns == expected_df.columns
    assert rows(actual_df) == rows(expected_df)


def test_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), "id", "id", "full")


@pytest.mark.parametrize("busy", [7, None])
def test_hot_key_is_spread_across_partitions(spark, busy):
    camera_id = when(col("id") % 3 == 0, lit(busy)).otherwise(col("id") % 1000)
    alarms_df = spark.range(30_000).withColumn("camera_id", camera_id)
    cameras_df = spark.range(1000).toDF("camera_id")

    def get_max_partition_size(df):
        partition_counts_df = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        return max(count for _, count in rows(partition_counts_df))

    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(
        spark, {**no_aqe_or_broadcast_conf, SHUFFLE_PARTITIONS_KEY: "32"}
    ):
        assert (
            get_max_partition_size(alarms_df.join(cameras_df, "camera_id", "left"))
            >= 10_000
        )
        assert (
            get_max_partition_size(
                salted_join(alarms_df, cameras_df, "camera_id", "id", "left")
            )
            < 4_000
        )


def test_small_table_is_joined_without_shuffle(spark):
    alarms_df, cameras_df = read_tables(
        spark, get_data_dir("sf0.001"), "alarms", "cameras"
    )
    assert "hashpartitioning" not in physical_plan(
        salted_join(alarms_df, cameras_df, "camera_id", "alarm_id")
    )


def test_dispatch_percentiles_match_sql_without_broadcast(
    spark, awkward_dir, empty_dir, monkeypatch
):
    monkeypatch.setattr(busy_keys, "BROADCAST_FILE_BYTES", 0)
    data_dirs = [get_data_dir("sf0.001"), awkward_dir, empty_dir]
    assert_query_matches_sql(
        spark, reports.dispatch_percentiles, reports_sql.DISPATCH_PERCENTILES, data_dirs
    )


def test_estimates_and_scores_are_unchanged_without_broadcast(spark, monkeypatch):
    def collect_results():
        estimates_df = archive.approx_dispatch_percentiles(
            spark, get_data_dir("sf0.001")
        )
        scores_df = models.false_alarm_classifier(spark, get_data_dir("sf0.001"))
        return rows(estimates_df, "customer_id", "valid_dispatch_count"), dict(
            rows(scores_df, "alarm_id", "p_false")
        )

    expected_counts, expected_scores = collect_results()
    monkeypatch.setattr(busy_keys, "BROADCAST_FILE_BYTES", 0)
    assert collect_results() == (
        expected_counts,
        pytest.approx(expected_scores, abs=1e-4),
    )
