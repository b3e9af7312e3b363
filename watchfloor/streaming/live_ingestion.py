"""Streaming ingestion of requests and CSV files, and the metrics used to monitor it."""

from __future__ import annotations

from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from watchfloor.jobs.ingestion import AlarmStore, LatestAlarmsCache
from watchfloor.operators.ordered import first_per_key
from watchfloor.operators.requests import DEFAULT_READ_LIMIT, validate_write_requests
from watchfloor.session import run_concurrently
from watchfloor.sources.drop_folder import (
    DropFolder,
    explode_alarm_records,
    parse_files,
)
from watchfloor.sources.versioned import BatchLog, KeyedTable
from watchfloor.sources.workspace import materialize
from watchfloor.streaming.base import AVAILABLE_NOW, EVERY_MINUTE, StreamJob, Trigger
from watchfloor.streaming.ordered_feeds import OrderedFeedJob

_SWEEP_INTERVAL_SECONDS = 60


class IngestStream(StreamJob):
    """Loads a stream of requests into a store and keeps the cache of each camera's latest alarms in sync.

    There is no watermark because alarms of any age are accepted. The store deduplicates requests, so batch
    boundaries don't matter and batches may arrive out of order or be replayed.
    """

    def __init__(self, store: AlarmStore, list_size: int = DEFAULT_READ_LIMIT) -> None:
        super().__init__(store.spark, store.path)
        self.store = store
        self.newest = LatestAlarmsCache(store, list_size)

    def start(
        self, requests: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        return [
            self._each_batch(
                "ingest", validate_write_requests(requests), self._load, trigger
            )
        ]

    def _load(self, validated_df: DataFrame, _batch_id: int) -> None:
        self.store.apply(materialize(validated_df))
        self.newest.refresh()


class IngestMetricsStream(OrderedFeedJob):
    """Writes hourly request volume, error rate and ingested alarm count per endpoint as each window closes.

    Requests are deduplicated with an aggregation, which unlike ``dropDuplicates`` combines rows before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_disorder_seconds: float = 600
    ) -> None:
        super().__init__(spark, path, max_disorder_seconds)
        schema = (
            "hour_start timestamp, path string, request_count bigint, rejected_count bigint, error_rate double, "
            "ingested_count bigint"
        )
        self._hourly = BatchLog(spark, f"{path}/hourly", schema)

    def start(
        self, requests: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        validated_df = validate_write_requests(requests).select(
            "received_at", "path", "request_id", "ingested_count"
        )
        hourly_metrics = (
            self._with_watermark(validated_df, "received_at", self.max_disorder_seconds)
            .groupBy(window("received_at", "1 hour"), "path", "request_id")
            .agg(F.max("ingested_count").alias("ingested"))
            .groupBy("window", "path")
            .agg(
                count("request_id").alias("request_count"),
                count_if(col("ingested") == 0).alias("rejected_count"),
                F.sum("ingested").alias("ingested_count"),
            )
            .filter(col("request_count") > 0)
            .withColumn("hour_start", col("window.start"))
            .withColumn("error_rate", col("rejected_count") / col("request_count"))
            .drop("window")
        )
        sources = {"api_requests": requests.select("request_id", "received_at")}
        return [
            self._each_batch_noting_late_rows(
                "hourly", hourly_metrics, sources, self._write_hours, trigger
            )
        ]

    def hourly(self) -> DataFrame:
        return self._hourly.read().drop("batch")

    def _write_hours(self, hourly_metrics: DataFrame, batch_id: int) -> None:
        self._hourly.write(batch_id, hourly_metrics)


class AlarmFileStream(StreamJob):
    """Loads CSV files from a drop folder, deduplicating alarms. An invalid file is rejected in full."""

    _ALARM = ["alarm_id", "camera_id", "alarm_ts", "alarm_type"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "alarm_id string, camera_id string, alarm_ts timestamp, alarm_type string, first_file string"
        self._alarms = KeyedTable(
            spark, f"{path}/alarms", schema, self._ALARM, sort_by=["alarm_ts"]
        )
        self._refused = BatchLog(
            spark,
            f"{path}/refused",
            "file_name string, delivered_at timestamp, verdict string",
        )
        self._folder: DropFolder | None = None

    def files_in(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return the job's input stream: every file that lands in ``source_dir``, regardless of name or size."""
        self._folder = DropFolder(self.spark, source_dir, annex=f"{self.path}/unlisted")
        return self._folder.watch(files_per_batch)

    def start(
        self, files: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        if self._folder:
            self._folder.sweep()
        query = self._each_batch("files", parse_files(files), self._load, trigger)
        if self._folder and trigger != AVAILABLE_NOW:
            Thread(target=self._keep_sweeping, args=[query], daemon=True).start()
        return [query]

    def alarms(self) -> DataFrame:
        """Return every distinct alarm with the ``first_file`` it appeared in."""
        return self._alarms.read().drop("batch")

    def refused_files(self) -> DataFrame:
        return self._refused.read().drop("batch")

    def _keep_sweeping(self, query: StreamingQuery) -> None:
        """Sweep the drop folder periodically. Stop the query if a sweep fails, so files aren't silently missed."""
        try:
            while not query.awaitTermination(_SWEEP_INTERVAL_SECONDS):
                self._folder.sweep()
        finally:
            query.stop()

    def _load(self, files: DataFrame, batch_id: int) -> None:
        files = materialize(files)
        is_accepted = col("verdict") == "accepted"
        alarms = explode_alarm_records(files.filter(is_accepted))
        existing_alarms = self._alarms.matching(alarms.select("alarm_ts"), batch_id - 1)
        new_alarms = first_per_key(
            alarms, self._ALARM, ["delivered_at", "file_name"]
        ).join(existing_alarms, self._ALARM, "left_anti")
        run_concurrently(
            self.spark,
            lambda: self._alarms.upsert(
                batch_id, new_alarms.withColumnRenamed("file_name", "first_file")
            ),
            lambda: self._refused.write(batch_id, files.filter(~is_accepted)),
        )
