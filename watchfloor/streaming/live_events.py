"""Sessionization, trailing counts and anomaly detection over the raw alarm stream.

The stream is ordered by ``received_at``. The late-data policy is applied per row: a row is accepted if its
alarm time is within the allowed lateness of its arrival time, in either direction. Results therefore don't
depend on batch boundaries. Rejected rows are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    session_window,
    sort_array,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.times import add_micros, to_micros
from watchfloor.operators.anomalies import (
    PRIOR_EVENTS_COL,
    RECENT_EVENTS_COL,
    ComparisonPeriods,
    classify_rate_changes,
)
from watchfloor.operators.chaining import aggregate_into_slots, merge_sessions
from watchfloor.operators.events import DEFAULT_GAP_SECONDS
from watchfloor.operators.frames import collect_timestamp_literals, stack
from watchfloor.operators.ordered import BLOCK
from watchfloor.operators.raw_alarms import (
    validate_timeliness,
    rejected_rows,
    filter_valid_alarms,
)
from watchfloor.operators.trailing import DEFAULT_WINDOW_SECONDS, trailing_counts
from watchfloor.schemas import SCHEMAS
from watchfloor.session import run_concurrently, sql_settings
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.versioned import BatchLog
from watchfloor.sources.workspace import materialize
from watchfloor.streaming.base import EVERY_MINUTE, StreamJob, Trigger, WatermarkedJob

DEFAULT_ALLOWED_LATENESS_SECONDS = 3600


class RawFeedJob(StreamJob):
    """Applies the late-data policy and passes valid alarms to :meth:`_process`."""

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness_seconds: float
    ) -> None:
        super().__init__(spark, path)
        self.allowance_seconds = allowed_lateness_seconds

    @property
    def max_disorder_seconds(self) -> float:
        """Twice the allowed lateness, since a maximally late alarm can follow a maximally future-dated one."""
        return 2 * self.allowance_seconds

    def start(
        self, raw_df: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        validated_df = validate_timeliness(raw_df, self.allowance_seconds)
        return [
            self._process(filter_valid_alarms(validated_df), trigger),
            self._append_to_table("set_aside", rejected_rows(validated_df), trigger),
        ]

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with their rejection ``reason``."""
        return self._table("set_aside", f"{SCHEMAS['raw_alarms']}, reason string")

    def _process(self, alarms: DataFrame, trigger: Trigger) -> StreamingQuery:
        raise NotImplementedError


class SessionStream(RawFeedJob, WatermarkedJob):
    """Sessionizes alarms into events and writes each event once, after the watermark finalizes it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = DEFAULT_GAP_SECONDS,
        allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, path, allowed_lateness_seconds)
        self.gap = to_micros(gap_seconds)

    def events(self) -> DataFrame:
        schema = "camera_id string, start_ts timestamp, end_ts timestamp, alarm_count bigint, alarm_types array<string>"
        return self._table("events", schema)

    def _process(self, alarms: DataFrame, trigger: Trigger) -> StreamingQuery:
        # A zero-length session window contains no rows, so group by the exact timestamp when the gap is 0.
        session = (
            session_window("alarm_ts", f"{self.gap} microseconds")
            if self.gap
            else col("alarm_ts")
        )
        events = (
            self._with_watermark(alarms, "alarm_ts", self.max_disorder_seconds)
            .groupBy("camera_id", session)
            .agg(
                F.min("alarm_ts").alias("start_ts"),
                F.max("alarm_ts").alias("end_ts"),
                count("alarm_type").alias("alarm_count"),
                sort_array(collect_set("alarm_type")).alias("alarm_types"),
            )
            .filter(col("alarm_count") > 0)
            .drop("session_window", "alarm_ts")
        )
        # Merge sessions before the shuffle, so a high-volume camera sends only a few rows per task to the state store.
        with sql_settings(
            self.spark,
            {
                "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
            },
        ):
            return self._append_to_table("events", events, trigger)


class RecentCountStream(RawFeedJob, WatermarkedJob):
    """Writes each alarm's trailing count once, after all alarms that could precede it have arrived.

    Alarms are buffered in state keyed by line number, so no camera becomes a hot key. They are emitted and
    evicted one time block at a time, together with one lookback window of alarms preceding that block.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: float = DEFAULT_WINDOW_SECONDS,
        allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, path, allowed_lateness_seconds)
        self.window_seconds = window_seconds
        self.lead_in = to_micros(window_seconds)
        schema = (
            "line_no bigint, camera_id string, alarm_ts timestamp, recent_count bigint"
        )
        self._counts = BatchLog(spark, f"{path}/counts", schema)

    def counts(self) -> DataFrame:
        return self._counts.read().drop("batch")

    def _process(self, alarms: DataFrame, trigger: Trigger) -> StreamingQuery:
        block_micros = max(BLOCK, self.lead_in)
        sliding_window = window(
            "alarm_ts",
            f"{self.lead_in + block_micros} microseconds",
            f"{block_micros} microseconds",
        )
        finalized_df = (
            self._with_watermark(alarms, "alarm_ts", self.max_disorder_seconds)
            .groupBy(sliding_window, "line_no", "camera_id")
            .agg(F.max("alarm_ts").alias("alarm_ts"))
        )
        return self._each_batch("counts", finalized_df, self._count_released, trigger)

    def _count_released(self, finalized_df: DataFrame, batch_id: int) -> None:
        window_start = col("window.start").alias("opening")
        alarms = materialize(
            finalized_df.select(
                "line_no", "camera_id", "alarm_ts", window_start
            ).dropna()
        )
        counts = trailing_counts(
            alarms, {"recent_count": self.window_seconds}, keys=["camera_id", "opening"]
        )
        self._counts.write(
            batch_id,
            counts.filter(col("alarm_ts") >= add_micros("opening", self.lead_in)),
        )


class AnomalyStream(RawFeedJob):
    """Publishes the list of anomalous cameras after every batch. Counts include events that are still open.

    The anchor is the latest alarm time across all cameras, so a batch can change the status of cameras that sent
    no data, which per-camera state cannot express. Instead, each camera's prior and recent counts are adjusted
    incrementally for events that changed or just crossed a period boundary.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = DEFAULT_GAP_SECONDS,
        allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
        periods: ComparisonPeriods = ComparisonPeriods(),
    ) -> None:
        super().__init__(spark, path, allowed_lateness_seconds)
        self.gap_seconds = gap_seconds
        self.periods = periods
        events_schema = "camera_id string, start_ts timestamp, end_ts timestamp, received_at timestamp, is_open boolean"
        self._events = BatchLog(
            spark, f"{path}/events", events_schema, TableLayout(sort_by=["start_ts"])
        )
        self._first_useful_batch = 0
        status_schema = f"camera_id string, {PRIOR_EVENTS_COL} bigint, {RECENT_EVENTS_COL} bigint, reason string"
        self._standings = BatchLog(spark, f"{path}/standings", status_schema)

    def anomalies(self, batch_id: int | None = None) -> DataFrame:
        """Return the anomalous cameras as of ``batch_id`` (default: latest)."""
        return (
            self._standings.read_last(batch_id)
            .filter(col("reason").isNotNull())
            .drop("batch")
        )

    def _process(self, alarms: DataFrame, trigger: Trigger) -> StreamingQuery:
        alarm_times = alarms.select("camera_id", "alarm_ts", "received_at")
        return self._each_batch("standings", alarm_times, self._update, trigger)

    def _update(self, alarms: DataFrame, batch_id: int) -> None:
        prev_open_events = self._events.read_last(batch_id - 1).filter("is_open")
        last_arrival = F.max("received_at").alias("received_at")
        intervals = stack(
            [
                aggregate_into_slots(
                    alarms, "camera_id", self.gap_seconds, last_arrival
                ),
                prev_open_events,
            ]
        )
        events = materialize(
            merge_sessions(intervals, "camera_id", self.gap_seconds, last_arrival)
        )

        # The event containing the latest alarm is always open, so the anchor can be recovered from open events.
        (prev_anchor,) = collect_timestamp_literals(prev_open_events, F.max("end_ts"))
        anchor, max_received_at = collect_timestamp_literals(
            events, F.max("end_ts"), F.max("received_at")
        )
        is_open = col("end_ts") >= add_micros(
            max_received_at, -to_micros(self.allowance_seconds + self.gap_seconds)
        )

        # These filters prune the scan to the time ranges that each period's start has just advanced over.
        start_ts = col("start_ts")
        event_history = self._events.read(self._first_useful_batch - 1, batch_id - 1)
        exited_recent = start_ts.between(
            self.periods.recent_start(prev_anchor), self.periods.recent_start(anchor)
        )
        exited_prior = start_ts.between(
            self.periods.prior_start(prev_anchor), self.periods.prior_start(anchor)
        )
        boundary_events = event_history.filter(
            ~col("is_open") & (exited_recent | exited_prior)
        )
        deltas = [
            self._tally(stack([prev_open_events, boundary_events]), prev_anchor, -1),
            self._tally(stack([events, boundary_events]), anchor, 1),
        ]
        counts = (
            stack([self._standings.read_last(batch_id - 1), *deltas])
            .groupBy("camera_id")
            .agg(
                F.sum(PRIOR_EVENTS_COL).alias(PRIOR_EVENTS_COL),
                F.sum(RECENT_EVENTS_COL).alias(RECENT_EVENTS_COL),
            )
            .filter(greatest(PRIOR_EVENTS_COL, RECENT_EVENTS_COL) > 0)
        )
        run_concurrently(
            self.spark,
            lambda: self._events.write(batch_id, events.withColumn("is_open", is_open)),
            lambda: self._standings.write(
                batch_id, classify_rate_changes(self.periods.with_rates(counts))
            ),
            lambda: self._skip_batches_before(event_history.filter(exited_prior)),
        )

    def _skip_batches_before(self, expired_events: DataFrame) -> None:
        """Exclude batches before the earliest one in ``expired_events`` from future reads.

        Events that closed before an expired event was first seen are even older, so they are no longer needed.
        """
        self._first_useful_batch = (
            expired_events.agg(F.min("batch")).first()[0] or self._first_useful_batch
        )

    def _tally(self, events: DataFrame, anchor: Column, weight: int) -> DataFrame:
        return events.select(
            "camera_id",
            when(self.periods.in_prior(col("start_ts"), anchor), weight)
            .otherwise(0)
            .alias(PRIOR_EVENTS_COL),
            when(self.periods.in_recent(col("start_ts"), anchor), weight)
            .otherwise(0)
            .alias(RECENT_EVENTS_COL),
        )
