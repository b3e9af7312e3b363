"""Launch a streaming job by name with default settings, reading its sources from an inbox directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchfloor.jobs.ingestion import AlarmStore
from watchfloor.schemas import SCHEMAS
from watchfloor.sources.archive import MonthlyArchive
from watchfloor.sources.tables import read_tables
from watchfloor.streaming.base import (
    AVAILABLE_NOW,
    EVERY_MINUTE,
    StreamJob,
    await_all,
    parquet_stream,
)
from watchfloor.streaming.live_dispositions import ArchiveStream, OverdueAlarmStream
from watchfloor.streaming.live_events import (
    AnomalyStream,
    RecentCountStream,
    SessionStream,
)
from watchfloor.streaming.live_ingestion import (
    AlarmFileStream,
    IngestMetricsStream,
    IngestStream,
)
from watchfloor.streaming.live_latest import LatestAlarmsStream
from watchfloor.streaming.live_reports import FalseAlarmRateStream, TopSitesStream


class StreamingJobSpec(NamedTuple):
    """A job's factory and inputs. ``build`` takes the session, the job's home directory and its ``static_tables``."""

    build: Callable[..., StreamJob]
    feeds: tuple[str, ...]
    static_tables: tuple[str, ...] = ()


def _build_ingest_stream(spark: SparkSession, home: str) -> IngestStream:
    return IngestStream(AlarmStore(spark, home))


def _build_archive_stream(
    spark: SparkSession, home: str, alarms: DataFrame
) -> ArchiveStream:
    return ArchiveStream(spark, home, MonthlyArchive(spark, f"{home}/archive"), alarms)


STREAMING_JOBS = {
    "ingest": StreamingJobSpec(_build_ingest_stream, ("api_requests",)),
    "ingest-metrics": StreamingJobSpec(IngestMetricsStream, ("api_requests",)),
    "alarm-files": StreamingJobSpec(AlarmFileStream, ("alarm_files",)),
    "latest": StreamingJobSpec(LatestAlarmsStream, ("alarm_events",)),
    "sessions": StreamingJobSpec(SessionStream, ("raw_alarms",)),
    "recent-counts": StreamingJobSpec(RecentCountStream, ("raw_alarms",)),
    "anomalies": StreamingJobSpec(AnomalyStream, ("raw_alarms",)),
    "archive": StreamingJobSpec(
        _build_archive_stream, ("disposition_feed",), ("alarms",)
    ),
    "overdue": StreamingJobSpec(OverdueAlarmStream, ("alarms", "dispositions")),
    "false-alarm-rate": StreamingJobSpec(
        FalseAlarmRateStream, ("dispositions",), ("alarms", "cameras")
    ),
    "top-sites": StreamingJobSpec(TopSitesStream, ("alarms",), ("cameras", "sites")),
}


def run_live(
    spark: SparkSession,
    name: str,
    inbox: str,
    home: str,
    data_dir: str | None = None,
    once: bool = False,
) -> None:
    """Run a job until it is stopped or, if ``once`` is set, until it has processed all data in ``inbox``."""
    spec = STREAMING_JOBS[name]
    if spec.static_tables and data_dir is None:
        raise ValueError(
            f"the {name} job needs a table folder with {' and '.join(spec.static_tables)}"
        )
    job = spec.build(spark, home, *read_tables(spark, data_dir, *spec.static_tables))
    sources = [_read_source_stream(job, f"{inbox}/{feed}", feed) for feed in spec.feeds]
    await_all(job.start(*sources, trigger=AVAILABLE_NOW if once else EVERY_MINUTE))


def _read_source_stream(job: StreamJob, source_dir: str, table: str) -> DataFrame:
    """Open a source stream. Alarm files from recorders are CSV; all other sources are Parquet."""
    return (
        job.files_in(source_dir)
        if table == "alarm_files"
        else parquet_stream(job.spark, source_dir, SCHEMAS[table])
    )
