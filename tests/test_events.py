"""Tests for alarm sessionization and trailing window counts."""

from bisect import bisect_left
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import (
    create_alarms_df,
    timestamp_at,
    create_df,
    collect_ordered,
    rows,
)
from watchfloor.functions.times import SECOND
from watchfloor.operators import chaining, events, gaps, trailing

STRING_ID_ALARMS_SCHEMA = "camera_id string, alarm_ts timestamp, alarm_type string"


@pytest.fixture(scope="module")
def dense_seconds():
    """Return alarm times for a busy and a quiet camera, on a half-second grid so ties and exact gaps are common."""
    rng = Random(11)
    return {
        1: [rng.randrange(-4000, 4000) / 2 for _ in range(1500)],
        2: [-600, 0, 0, 600, 1200, 5000],
    }


def brute_force_sessionize(seconds, gap):
    sessions = []
    for second in sorted(seconds):
        if not sessions or second - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(second)
    return sessions


@pytest.mark.parametrize(
    ("seconds", "gap", "expected"),
    [
        ([0, 50, 90, 180], 60, [(0, 90, 3), (180, 180, 1)]),
        ([120.000001, 60, 0], 60, [(0, 60, 2), (120.000001, 120.000001, 1)]),
        ([0, 5, 0], 0, [(0, 0, 2), (5, 5, 1)]),
    ],
)
def test_gaps_are_measured_from_the_previous_alarm(spark, seconds, gap, expected):
    events_df = events.sessionize(create_alarms_df(spark, {1: seconds}), gap)
    assert rows(events_df) == [
        (1, timestamp_at(start), timestamp_at(end), count, ["motion"])
        for start, end, count in expected
    ]


@pytest.mark.parametrize("gap", [0, 1, 7, 10, 600])
def test_event_spans_match_brute_force(spark, dense_seconds, gap):
    assert rows(events.event_spans(create_alarms_df(spark, dense_seconds), gap)) == [
        (camera, timestamp_at(session[0]), timestamp_at(session[-1]), len(session))
        for camera, seconds in dense_seconds.items()
        for session in brute_force_sessionize(seconds, gap)
    ]


def test_sweep_agrees_with_chaining_at_each_limit(spark, dense_seconds):
    gap_limits, expected = [0, 3, 10, 13, 600], []
    for gap in gap_limits:
        sessions = [
            session
            for seconds in dense_seconds.values()
            for session in brute_force_sessionize(seconds, gap)
        ]
        sizes = [len(session) for session in sessions]
        expected.append(
            (
                gap,
                len(sessions),
                sizes.count(1),
                max(sizes),
                max(session[-1] - session[0] for session in sessions),
            )
        )
    assert (
        rows(
            events.sweep_gap_limits(create_alarms_df(spark, dense_seconds), gap_limits)
        )
        == expected
    )


@pytest.mark.parametrize(("gap", "slots_per_block"), [(3, 1), (10, 3)])
def test_sessions_are_merged_across_any_number_of_blocks(
    spark, dense_seconds, monkeypatch, gap, slots_per_block
):
    monkeypatch.setattr(chaining, "SLOTS_PER_BLOCK", slots_per_block)
    monkeypatch.setattr(chaining, "BLOCK", 7 * SECOND)
    alarms_df = create_alarms_df(spark, dense_seconds).withColumn(
        "alarm_type", expr("string(unix_seconds(alarm_ts) % 5)")
    )
    sessions = [
        (camera, session)
        for camera, seconds in dense_seconds.items()
        for session in brute_force_sessionize(seconds, gap)
    ]
    assert rows(events.sessionize(alarms_df, gap)) == [
        (
            camera,
            timestamp_at(session[0]),
            timestamp_at(session[-1]),
            len(session),
            sorted({str(int(second // 1) % 5) for second in session}),
        )
        for camera, session in sessions
    ]
    assert rows(
        events.label_alarms(alarms_df, gap).join(alarms_df, "alarm_id"),
        "event_id",
        "seq_no",
        "alarm_ts",
    ) == [
        (f"EVT-{rank:06d}", seq_no, timestamp_at(second))
        for rank, (_, session) in enumerate(sessions, 1)
        for seq_no, second in enumerate(session, 1)
    ]
    labelled_df = chaining.label_sessions(
        chaining.aggregate_into_slots(alarms_df, "camera_id", gap), "camera_id", gap
    )
    sizes_df = labelled_df.groupBy("camera_id", "chain_start").sum("alarm_count")
    assert rows(sizes_df) == [
        (camera, timestamp_at(session[0]), len(session)) for camera, session in sessions
    ]
    expected_idle_periods = [
        (camera, timestamp_at(session[-1]), timestamp_at(next_session[0]))
        for (camera, session), (next_camera, next_session) in pairwise(sessions)
        if camera == next_camera
    ]
    assert [
        period[:3]
        for period in rows(events.idle_periods(alarms_df, gap).filter("NOT still_idle"))
    ] == expected_idle_periods
    test_sweep_agrees_with_chaining_at_each_limit(spark, dense_seconds)


@pytest.mark.parametrize("gap", [1, 60, 3600])
def test_window_partitions_stay_bounded_for_a_continuously_active_camera(
    spark, monkeypatch, gap
):
    max_partition_sizes = []
    original_mark = chaining._mark

    def spy_mark(spans, keys, gap_micros):
        max_partition_sizes.append(
            spans.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return original_mark(spans, keys, gap_micros)

    monkeypatch.setattr(chaining, "_mark", spy_mark)
    alarms_df = spark.range(100_000).selectExpr(
        "1 AS camera_id", f"timestamp_seconds(id * {gap}) AS alarm_ts"
    )
    assert rows(events.event_spans(alarms_df, gap), "alarm_count") == [(100_000,)]
    assert max_partition_sizes == [chaining.SLOTS_PER_BLOCK + 1] * 2 + [25]


def test_negative_gap_is_rejected(spark):
    with pytest.raises(ValueError, match="0 seconds or more"):
        events.sessionize(create_alarms_df(spark, {}), -1)


def test_string_camera_ids_are_numbered_in_lexicographic_order(spark):
    alarms_df = create_df(
        spark,
        STRING_ID_ALARMS_SCHEMA,
        [
            ("CAM-2", timestamp_at(0), "b"),
            ("CAM-10", timestamp_at(500), "b"),
            ("CAM-10", timestamp_at(500), "B"),
        ],
    )
    numbered_df = events.numbered_events(alarms_df)
    assert collect_ordered(numbered_df, "event_id", "camera_id", "alarm_types") == [
        ("EVT-000001", "CAM-10", ["B", "b"]),
        ("EVT-000002", "CAM-2", ["b"]),
    ]


def test_numbered_events_preserve_nulls_and_duplicates_across_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(chaining, "SLOTS_PER_BLOCK", 2)
    monkeypatch.setattr(chaining, "BLOCK", SECOND)
    records = [(None, timestamp_at(second), None) for second in range(0, 601, 60)] * 2
    records += [
        (None, timestamp_at(300), "b"),
        (None, timestamp_at(661), None),
        ("", timestamp_at(119), ""),
        ("", timestamp_at(120), "a"),
        ("", None, "c"),
    ]
    alarms_df = create_df(
        spark,
        STRING_ID_ALARMS_SCHEMA,
        [*records, ("CAM-1", timestamp_at(1), "a"), ("CAM-2", None, None)],
    )
    assert collect_ordered(events.numbered_events(alarms_df)) == [
        ("EVT-000001", None, timestamp_at(0), timestamp_at(600), 23, ["b"]),
        ("EVT-000002", None, timestamp_at(661), timestamp_at(661), 1, []),
        ("EVT-000003", "", timestamp_at(119), timestamp_at(120), 2, ["", "a"]),
        ("EVT-000004", "CAM-1", timestamp_at(1), timestamp_at(1), 1, ["a"]),
    ]
    assert not rows(
        events.numbered_events(create_df(spark, STRING_ID_ALARMS_SCHEMA, []))
    )


def test_event_id_does_not_truncate_large_ranks(spark):
    ranks_df = spark.range(999_999, 1_000_001)
    assert rows(ranks_df.select(events.event_id(ranks_df["id"]))) == [
        ("EVT-1000000",),
        ("EVT-999999",),
    ]


def test_trailing_window_is_start_inclusive_and_end_exclusive(spark):
    counts_df = trailing.recent_counts(
        create_alarms_df(spark, {1: [0, 0, 30, 60, 60.000001, 200], 2: [31]})
    )
    assert [count for _, count in rows(counts_df, "alarm_id", "recent_count")] == [
        0,
        0,
        2,
        3,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("flooded", [False, True])
def test_trailing_counts_match_binary_search(spark, dense_seconds, flooded):
    windows = {
        f"count_{n}": width
        for n, width in enumerate([0, 0.5, 60, 599.5, 600, 600.5, 1000, 1800, 10**6])
    }
    counts_df = trailing.trailing_counts(
        create_alarms_df(spark, dense_seconds), windows, flooded=flooded
    )
    sorted_seconds = {
        camera: sorted(seconds) for camera, seconds in dense_seconds.items()
    }
    assert rows(counts_df, "camera_id", "alarm_ts", *windows) == [
        (
            camera,
            timestamp_at(t),
            *(
                bisect_left(seconds, t) - bisect_left(seconds, t - width)
                for width in windows.values()
            ),
        )
        for camera, seconds in sorted_seconds.items()
        for t in seconds
    ]


def test_gap_threshold_ties_resolve_to_the_lowest_value(spark):
    uniform_seconds = [0, 5, 10, 15]
    symmetric_seconds = [0, 1, 11, 111]
    thresholds_df = gaps.learn_gap_thresholds(
        create_alarms_df(spark, {1: uniform_seconds, 2: symmetric_seconds}), min_gaps=3
    )
    assert rows(thresholds_df) == [(2, 3, 1.0, 3)]
