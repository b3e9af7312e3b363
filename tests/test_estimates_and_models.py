"""Test estimates and models that have no SQL equivalent against brute force, held-out data or injected anomalies."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    DAY,
    create_alarms_df,
    timestamp_at,
    get_data_dir,
    create_df,
    rows,
    run_sql,
)
from watchfloor.functions.times import timestamp_lit
from watchfloor.models import false_alarms, operator_effects
from watchfloor.models.forecast import forecast_week
from watchfloor.models.unusual_weeks import rank_unusual_cameras
from watchfloor.plans import archive, events, models, reports
from watchfloor.plans.inputs_sql import STORED_EVENTS_CTE
from watchfloor.sources.exports import read_snapshot
from watchfloor.sources.tables import read_tables

CUTOFF_DATE = "2026-06-07"

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.fixture(params=["usual", "awkward"])
def data_dir(request):
    return (
        get_data_dir("sf0.1")
        if request.param == "usual"
        else request.getfixturevalue("awkward_dir")
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_rank_error_within_half_percent(result, values_by_key, probabilities):
    assert [key for key, *_ in result] == sorted(values_by_key)
    for key, count, *estimates in result:
        values = sorted(values_by_key[key])
        assert count == len(values)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approx_dispatch_percentiles(spark, data_dir):
    durations_sql = """
        SELECT customer_id, (epoch_us(dispatched_at) - epoch_us(acknowledged_at)) / 1e6 AS seconds
        FROM disposition_history JOIN cameras USING (camera_id) JOIN sites USING (site_id) WHERE seconds >= 0"""
    result = rows(archive.approx_dispatch_percentiles(spark, data_dir))
    assert_rank_error_within_half_percent(
        result, group_by_key(rows(run_sql(data_dir, durations_sql))), (0.5, 0.95, 0.99)
    )


def test_approx_gap_quantiles(spark, data_dir):
    alarms = rows(
        run_sql(
            data_dir,
            "SELECT camera_id, epoch_us(alarm_ts), alarm_id, alarm_type FROM alarms",
        )
    )
    gaps = group_by_key(
        (curr[3], (curr[1] - prev[1]) / 1e6)
        for prev, curr in pairwise(alarms)
        if prev[0] == curr[0]
    )
    assert_rank_error_within_half_percent(
        rows(events.approx_gap_quantiles(spark, data_dir)), gaps, (0.25, 0.5, 0.9)
    )


def test_approx_active_cameras(spark, data_dir):
    cameras_by_day = group_by_key(
        rows(run_sql(data_dir, "SELECT alarm_ts::DATE, camera_id FROM alarms"))
    )
    result = rows(reports.approx_active_cameras(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(cameras)) for day, cameras in cameras_by_day.items()
    ]
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact_count = len(
                {
                    camera
                    for days_ago in range(window_days)
                    for camera in cameras_by_day[day - timedelta(days_ago)]
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.parametrize(
    ("data_dir", "broadcast_rows"),
    [("usual", 10**6), ("awkward", 0)],
    indirect=["data_dir"],
)
def test_adjusted_rates_solve_the_normal_equations(
    spark, monkeypatch, data_dir, broadcast_rows
):
    monkeypatch.setattr(operator_effects, "BROADCAST_ROWS", broadcast_rows)
    outcomes_sql = """
        SELECT camera_id, operator_id, (outcome = 'false_alarm')::INT FROM alarms JOIN dispositions USING (alarm_id)"""
    camera_ids, operator_ids, is_false_alarm = np.array(
        rows(run_sql(data_dir, outcomes_sql))
    ).T
    operators, operator_idx = np.unique(operator_ids, return_inverse=True)
    camera_idx = np.unique(camera_ids, return_inverse=True)[1] + len(operators)
    normal_matrix = 20 * np.identity(camera_idx.max() + 1)
    rhs = np.zeros(camera_idx.max() + 1)
    for row_idx in (operator_idx, camera_idx):
        np.add.at(rhs, row_idx, is_false_alarm - is_false_alarm.mean())
        for col_idx in (operator_idx, camera_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    adjusted_rates = (
        is_false_alarm.mean() + np.linalg.solve(normal_matrix, rhs)[: len(operators)]
    )
    counts = np.bincount(operator_idx)
    expected = np.column_stack(
        [
            operators,
            counts,
            np.bincount(operator_idx, is_false_alarm) / counts,
            adjusted_rates,
        ]
    )
    np.testing.assert_allclose(
        rows(models.adjusted_operator_rates(spark, data_dir)),
        expected,
        rtol=0,
        atol=1e-7,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_beats_base_rate_on_held_out_alarms(spark, tmp_path, scale):
    data_dir = get_data_dir(scale)
    scored_df = models.false_alarm_classifier(
        spark, data_dir, CUTOFF_DATE, str(tmp_path)
    )
    holdout_sql = f"SELECT alarm_id, outcome FROM alarms LEFT JOIN dispositions USING (alarm_id) WHERE alarm_ts >= '{CUTOFF_DATE}'"
    scores = dict(rows(scored_df, "alarm_id", "p_false"))
    outcomes = dict(rows(run_sql(data_dir, holdout_sql)))
    assert scores.keys() == outcomes.keys()

    scores_by_outcome = group_by_key(
        (outcome, scores[alarm_id]) for alarm_id, outcome in outcomes.items()
    )
    false_alarm_scores = np.array(scores_by_outcome["false_alarm"])
    true_alarm_scores = np.sort(scores_by_outcome["true_alarm"])
    auc = np.searchsorted(true_alarm_scores, false_alarm_scores).mean() / len(
        true_alarm_scores
    )
    brier_score = np.mean(
        np.concatenate([1 - false_alarm_scores, true_alarm_scores]) ** 2
    )
    metrics = read_snapshot(spark, f"{tmp_path}/quality").first()
    assert (metrics.area_under_roc, metrics.squared_error) == pytest.approx(
        (auc, brier_score), abs=1e-3
    )
    assert auc >= 0.75 and brier_score <= 0.9 * metrics.baseline_squared_error


def test_classifier_has_no_future_data_leakage(spark, tmp_path, awkward_dir):
    def train_and_score(alarms_df, dispositions_df, model_name):
        alarms_df = false_alarms.with_burst_counts(alarms_df)
        model_path = str(tmp_path / model_name)
        false_alarms.train(alarms_df, dispositions_df, CUTOFF_DATE, model_path)
        scored_df = false_alarms.FalseAlarmModel(spark, model_path).score(
            alarms_df.filter(before_next_week)
        )
        return [p_false for _, p_false in rows(scored_df, "alarm_id", "p_false")]

    before_next_week = col("alarm_ts") < timestamp_lit("2026-06-14")
    alarms_df, dispositions_df = read_tables(
        spark, awkward_dir, "alarms", "dispositions"
    )
    past_dispositions_df = dispositions_df.filter(
        col("acknowledged_at") < timestamp_lit(CUTOFF_DATE)
    )
    full_data_scores = train_and_score(alarms_df, dispositions_df, "all")
    assert all(0 <= score <= 1 for score in full_data_scores)
    assert train_and_score(
        alarms_df.filter(before_next_week), past_dispositions_df, "past"
    ) == pytest.approx(full_data_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("cut_seconds", "lowest", "highest"), [(10, 0.5, 0.5), (11, 0.51, 1)]
)
def test_classifier_handles_no_labels_and_single_class(
    spark, tmp_path, cut_seconds, lowest, highest
):
    alarms_df = false_alarms.with_burst_counts(
        create_alarms_df(spark, {1: [0, 5], 2: [900]})
    )
    dispositions_df = create_df(
        spark,
        "dispositions",
        [(n, n, "false_alarm", 1, timestamp_at(10), None) for n in (1, 2)],
    )
    false_alarms.train(
        alarms_df, dispositions_df, timestamp_at(cut_seconds), str(tmp_path)
    )
    scores = rows(
        false_alarms.FalseAlarmModel(spark, str(tmp_path)).score(alarms_df), "p_false"
    )
    assert len(scores) == 3 and all(lowest <= score <= highest for (score,) in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_with_calibrated_intervals(spark, scale):
    daily_counts_sql = f"WITH {STORED_EVENTS_CTE} SELECT camera_id, start_date, count(*) FROM camera_events GROUP BY ALL"
    counts = {
        (camera, day): count
        for camera, day, count in rows(run_sql(get_data_dir(scale), daily_counts_sql))
    }
    result = rows(models.event_volume_forecast(spark, get_data_dir(scale)))
    actual = np.array([counts.get((camera, day), 0) for camera, day, *_ in result])
    baseline = np.array(
        [counts.get((camera, day - timedelta(7)), 0) for camera, day, *_ in result]
    )
    forecast, lower, upper = np.array([row[2:] for row in result]).T
    assert np.mean((forecast - actual) ** 2) <= 0.85 * np.mean((baseline - actual) ** 2)
    assert np.mean((lower <= actual) & (actual <= upper)) >= 0.85
    assert np.mean(upper - lower) <= 4 * np.mean(abs(baseline - actual))


def test_forecast_captures_weekly_seasonality_and_ignores_future_alarms(spark):
    working_days = [
        day for day in range(-56, 0) if timestamp_at(day * DAY).weekday() < 5
    ]
    history = {
        1: [day * DAY + n * 100 for day in working_days for n in range(10)],
        2: [-DAY],
        3: [-20_000 * DAY],
    }
    result = rows(forecast_week(create_alarms_df(spark, history), timestamp_at(0)))
    assert result == rows(
        forecast_week(
            create_alarms_df(spark, {**history, 2: [-DAY, 0], 4: [0]}), timestamp_at(0)
        )
    )
    assert len(result) == 21 and all(
        0 <= lower <= forecast <= upper < math.inf
        for *_, forecast, lower, upper in result
    )
    assert [round(forecast) for camera, _, forecast, *_ in result if camera == 1] == [
        0,
        0,
        10,
        10,
        10,
        10,
        10,
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_centroids_are_saved(spark, tmp_path, scale):
    start_hours = run_sql(
        get_data_dir(scale),
        f"WITH {STORED_EVENTS_CTE} SELECT camera_id, hour(start_ts) FROM camera_events",
    )
    hours_by_camera = {
        camera: hours
        for camera, hours in group_by_key(rows(start_hours)).items()
        if len(hours) >= 20
    }
    result = rows(
        models.camera_rhythm_clusters(spark, get_data_dir(scale), str(tmp_path))
    )
    assert [row[:2] for row in result] == [
        (camera, len(hours)) for camera, hours in hours_by_camera.items()
    ]

    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_camera.values()
        ]
    )
    clusters = np.array([cluster for *_, cluster in result])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    np.testing.assert_allclose(
        [centroid for *_, centroid in rows(read_snapshot(spark, str(tmp_path)))],
        centroids,
    )


def test_injected_anomalies_rank_first_with_correct_main_factor(spark):
    # Generate cameras with stable behavior, then inject a different anomaly into five of them in the last week.
    anomaly_types = ["volume", "burstiness", "seasonality", "type_mix", "verdicts"]
    rng = Random(2)
    alarms = [(-1, 59, timestamp_at(0), "motion")]
    dispositions = []
    for camera in range(60):
        for day in range(1, 57):
            anomaly = (
                anomaly_types[camera]
                if camera < len(anomaly_types) and day <= 7
                else None
            )
            for _ in range(15 if anomaly == "volume" else rng.randrange(1, 6)):
                start = (
                    -day * DAY
                    + (12 * 3600 if anomaly == "seasonality" else 0)
                    + rng.randrange(1, 8 * 3600)
                )
                for second in range(
                    12 if anomaly == "burstiness" else rng.randrange(1, 4)
                ):
                    alarm_type = (
                        "tamper"
                        if anomaly == "type_mix"
                        else rng.choice(["motion", "person"])
                    )
                    outcome = (
                        "true_alarm"
                        if anomaly == "verdicts" or rng.random() < 0.1
                        else "false_alarm"
                    )
                    dispositions.append(
                        (len(alarms), len(alarms), outcome, 1, timestamp_at(0), None)
                    )
                    alarms.append(
                        (len(alarms), camera, timestamp_at(start + second), alarm_type)
                    )
    ranked_df = rank_unusual_cameras(
        create_df(spark, "alarms", alarms),
        create_df(spark, "dispositions", dispositions),
    )
    result = rows(ranked_df, "anomaly_rank", "camera_id", "main_factor")
    assert [rank for rank, *_ in result] == list(range(1, 61))
    assert sorted(row[1:] for row in result[:5]) == list(enumerate(anomaly_types))


def test_full_history_baseline_starts_at_first_alarm_per_camera(spark):
    """Camera 1 has alarms only in week 1 of 30. Cameras 2 and 3 have daily alarms for the last 30 and 2.5 weeks."""
    days_ago = {
        1: [210 - n / 10 for n in range(58)],
        2: range(211),
        3: [n + 0.5 for n in range(18)],
    }
    alarms_df = create_alarms_df(
        spark,
        {
            camera: [-days * DAY for days in offsets]
            for camera, offsets in days_ago.items()
        },
    )
    ranked_df = rank_unusual_cameras(alarms_df, create_df(spark, "dispositions", []))
    assert rows(ranked_df, "camera_id", "last_week_events", "usual_weekly_events") == [
        (1, 0, pytest.approx(2, rel=0.01)),
        (2, 7, pytest.approx(7)),
        (3, 7, pytest.approx(11 / 1.5)),
    ]


def test_anomaly_scores_are_finite(spark, data_dir):
    scores = [
        score
        for (score,) in rows(
            models.learned_camera_anomaly_scores(spark, data_dir), "anomaly_score"
        )
    ]
    assert scores and all(0 <= score < math.inf for score in scores)


@pytest.mark.parametrize(
    "query",
    [
        archive.approx_dispatch_percentiles,
        events.approx_gap_quantiles,
        reports.approx_active_cameras,
        models.adjusted_operator_rates,
        models.event_volume_forecast,
        models.camera_rhythm_clusters,
        models.learned_camera_anomaly_scores,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
