"""Tests for boundaries, tie-breaking, parameters and row order in anomaly detection and reports."""

from datetime import date

import pytest

from tests.support import (
    DAY,
    MICROSECOND,
    create_alarms_df,
    timestamp_at,
    get_data_dir,
    create_df,
    collect_ordered,
    rows,
)
from watchfloor.operators import anomalies, baselines, reports, response_times
from watchfloor.operators.anomalies import (
    NEW_SPIKE,
    PRIOR_EVENTS_COL,
    RATE_DECREASE,
    RATE_INCREASE,
    RECENT_EVENTS_COL,
    ComparisonPeriods,
)
from watchfloor.plans import reports as report_plans


@pytest.fixture(scope="module")
def cameras(spark):
    return create_df(
        spark,
        "cameras",
        [(n, n, f"camera {n}", "active", date(2026, 1, 1)) for n in (1, 2, 3)],
    )


@pytest.fixture(scope="module")
def sites(spark):
    return create_df(
        spark, "sites", [(n, n, "Acme", f"site {n}", "north", "UTC") for n in (1, 2, 3)]
    )


def create_dispositions_df(spark, outcomes):
    """Create one disposition per outcome, with sequential alarm IDs starting at 1."""
    return create_df(
        spark,
        "dispositions",
        [
            (n, n, outcome, 1, timestamp_at(0), None)
            for n, outcome in enumerate(outcomes, 1)
        ],
    )


def compute_rates(spark, counts):
    return ComparisonPeriods().with_rates(
        create_df(
            spark, f"{PRIOR_EVENTS_COL} bigint, {RECENT_EVENTS_COL} bigint", counts
        )
    )


def test_period_start_is_inclusive(spark):
    seconds_by_camera = {
        1: [0, -7 * DAY, -37 * DAY],
        2: [-37 * DAY - MICROSECOND],
        3: [-37 * DAY - 60, -37 * DAY],
    }
    assert rows(
        anomalies.event_rates_from_alarms(create_alarms_df(spark, seconds_by_camera))
    ) == [(1, 1, 2, 1 / 30, 2 / 7)]


def test_anchor_and_period_lengths_are_configurable(spark):
    alarms_df = create_alarms_df(spark, {1: [-4 * DAY, -2 * DAY, -100, 0, 100]})
    assert rows(
        anomalies.event_rates_from_alarms(
            alarms_df, timestamp_at(0), ComparisonPeriods(1, 2)
        )
    ) == [(1, 1, 2, 0.5, 2.0)]
    with pytest.raises(ValueError, match="at least one day"):
        ComparisonPeriods(recent_days=0)


def test_anomaly_requires_rate_change_and_min_events(spark):
    counts = [(0, 5), (5, 0), (15, 7), (60, 7), (0, 4), (16, 7), (59, 7), (4, 4)]
    assert rows(
        anomalies.flag_anomalies(compute_rates(spark, counts)),
        PRIOR_EVENTS_COL,
        RECENT_EVENTS_COL,
        "reason",
    ) == [
        (0, 5, NEW_SPIKE),
        (5, 0, RATE_DECREASE),
        (15, 7, RATE_INCREASE),
        (60, 7, RATE_DECREASE),
    ]


def test_anomaly_thresholds_are_configurable(spark):
    flagged_df = anomalies.flag_anomalies(
        compute_rates(spark, [(0, 2), (15, 7), (40, 7)]), min_events=2, high=3, low=0.8
    )
    assert rows(flagged_df, PRIOR_EVENTS_COL, "reason") == [
        (0, NEW_SPIKE),
        (40, RATE_DECREASE),
    ]


def create_daily_alarms_df(spark, counts):
    return create_alarms_df(
        spark,
        {
            1: [
                day * DAY + n * 100
                for day, count in enumerate(counts)
                for n in range(count)
            ]
        },
    )


def test_change_points_break_ties_by_earliest_date(spark):
    change_points_df = baselines.change_points(
        create_daily_alarms_df(spark, [1, 1, 1, 4, 4, 4, 1, 1, 1])
    )
    assert rows(change_points_df) == [(1, date(2026, 6, 23), 1.0, 2.5)]


def test_sigma_clipping_removes_masked_outlier_in_later_iteration(spark):
    baselines_df = baselines.sigma_clipped_baselines(
        create_daily_alarms_df(spark, [200, 190, 9] + [1] * 40)
    )
    assert rows(baselines_df) == [(1, 1.0, 0.0, 3, 2)]


def test_top_sites_uses_half_open_period_and_breaks_ties_by_lowest_id(
    spark, cameras, sites
):
    alarms_df = create_alarms_df(spark, {3: [0, 100, 100], 2: [50], 1: [-MICROSECOND]})
    top_sites_df = reports.top_sites(
        alarms_df, cameras, sites, timestamp_at(0), timestamp_at(100), limit=1
    )
    assert rows(top_sites_df, "site_id", "alarm_count") == [(2, 1)]


def test_camera_activity_end_is_exclusive_and_optional(spark, cameras):
    tables = (
        create_alarms_df(spark, {2: [100]}),
        create_dispositions_df(spark, ["false_alarm"]),
        cameras,
    )
    columns = "camera_id", "recent_alarms", "recent_false_alarms"
    assert collect_ordered(
        reports.camera_activity(*tables, timestamp_at(0), timestamp_at(100)), *columns
    ) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert collect_ordered(
        reports.camera_activity(*tables, timestamp_at(0)), *columns
    ) == [(2, 1, 1), (1, 0, 0), (3, 0, 0)]


@pytest.mark.parametrize(
    ("before", "now", "change", "flagged"),
    [
        ((3, 5), (9, 10), 0.5, False),
        ((0, 5), (3, 5), None, False),
        ((3, 4), (1, 3), -0.5556, True),
    ],
)
def test_week_over_week_change_is_exact(spark, cameras, before, now, change, flagged):
    alarms_df = create_alarms_df(spark, {1: [-7 * DAY] * before[1] + [0] * now[1]})
    outcomes = [
        "false_alarm" if n < false_count else "ignored"
        for false_count, total in (before, now)
        for n in range(total)
    ]
    assert collect_ordered(
        reports.rolling_false_alarm_rate(
            alarms_df, create_dispositions_df(spark, outcomes), cameras
        )
    )[-1][-2:] == (
        change,
        flagged,
    )


def test_negative_dispatch_times_are_counted_separately(spark, cameras, sites):
    alarms_df = create_alarms_df(spark, {1: [0] * 6, 2: [0], 3: [0]})
    dispatch_times = [
        timestamp_at(-5),
        timestamp_at(0),
        timestamp_at(10),
        timestamp_at(20),
        timestamp_at(40),
        None,
        timestamp_at(-1),
        timestamp_at(146.095),
    ]
    dispositions_df = create_df(
        spark,
        "dispositions",
        [
            (n, n, "ignored", 1, timestamp_at(0), t)
            for n, t in enumerate(dispatch_times, 1)
        ],
    )
    assert collect_ordered(
        response_times.dispatch_percentiles(dispositions_df, alarms_df, cameras, sites)
    ) == [
        (1, "Acme", 5, 4, 1, 15.0, 37.0),
        (2, "Acme", 1, 0, 1, None, None),
        (3, "Acme", 1, 1, 0, 146.1, 146.1),
    ]


def test_confirmation_lookback_is_exactly_fourteen_days(spark, cameras, sites):
    alarms_df = create_alarms_df(
        spark, {1: [-14 * DAY], 2: [-14 * DAY - MICROSECOND], 3: [0]}
    )
    predictions_df = create_df(spark, "alarm_id bigint", [(1,), (2,), (2,)])
    unconfirmed_df = reports.unconfirmed_cameras(
        predictions_df,
        alarms_df,
        create_dispositions_df(spark, ["true_alarm"] * 2),
        cameras,
        sites,
    )
    assert rows(unconfirmed_df, "camera_id") == [(2,)]


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (report_plans.top_sites, lambda row: (-row[5], row[0])),
        (report_plans.camera_activity, lambda row: (-row[3], -row[2], row[0])),
        (report_plans.rolling_false_alarm_rate, lambda row: (row[0], row[2])),
        (report_plans.dispatch_percentiles, lambda row: row[0]),
        (report_plans.unconfirmed_cameras, lambda row: row[0]),
    ],
)
def test_reports_follow_documented_sort_order(spark, query, sort_key):
    report_rows = collect_ordered(query(spark, get_data_dir("sf0.01")))
    assert report_rows == sorted(report_rows, key=sort_key)
