"""CLI with one subcommand per batch job, ``stream`` for streaming jobs and ``query`` for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from watchfloor.jobs.archiving import (
    archive_dispositions,
    first_retained_month,
    search_camera,
)
from watchfloor.jobs.checksum import recent_count_checksum
from watchfloor.jobs.grouping import group_alarms
from watchfloor.jobs.ingestion import AlarmStore, backfill_from_csv, ingest_requests
from watchfloor.jobs.review import review_anomalies
from watchfloor.jobs.screening import screen_alarm_csv
from watchfloor.jobs.snapshots import snapshot_reports
from watchfloor.operators.recent import recent_events
from watchfloor.operators.requests import DEFAULT_READ_LIMIT
from watchfloor.plans import (
    anomalies,
    archive,
    events,
    ingestion,
    models,
    quality,
    reports,
    streams,
)
from watchfloor.session import build_session
from watchfloor.sources.archive import MonthlyArchive
from watchfloor.sources.exports import read_snapshot, write_snapshot
from watchfloor.sources.tables import read_tables, register_tables
from watchfloor.streaming.launch import STREAMING_JOBS, run_live

MAX_DISPLAY_ROWS = 1000


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            events,
            anomalies,
            reports,
            ingestion,
            archive,
            quality,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a query's result, or write it to ``output`` as Parquet and return its row count."""
    result = discover_queries()[name](spark, data_dir)
    if output is None:
        return result
    write_snapshot(result, output)
    return read_snapshot(spark, output).agg(count("*").alias("rows_written"))


def run_sql_file(spark: SparkSession, data_dir: str, sql_file: str) -> DataFrame:
    """Run a Spark SQL report over the five relational tables."""
    register_tables(spark, data_dir)
    return spark.sql(Path(sql_file).read_text())


def screen(
    spark: SparkSession, input_path: str, records_path: str, **options
) -> DataFrame:
    """Validate alarm CSV files and return record and line counts by reason."""
    records = screen_alarm_csv(spark, input_path, records_path, **options)
    return records.groupBy("reason").agg(
        count("*").alias("records"), F.sum("line_count").alias("lines")
    )


def ingest(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    log_format: str = "parquet",
) -> DataFrame:
    """Ingest a request log and aggregate the store's receipts by status."""
    receipts = ingest_requests(spark, requests_path, store_path, log_format).receipts()
    return receipts.groupBy("status").agg(
        count("*").alias("requests"), F.sum("ingested_count").alias("alarms")
    )


def backfill(
    spark: SparkSession, csv_path: str, store_path: str, received_at: str
) -> DataFrame:
    """Backfill from an alarm CSV and count the store's rejected rows by reason."""
    return (
        backfill_from_csv(spark, csv_path, store_path, received_at)
        .rejected_rows()
        .groupBy("reason")
        .count()
    )


def update_archive(
    spark: SparkSession, data_dir: str, archive_path: str, as_of: str
) -> DataFrame:
    """Archive the current dispositions and return row counts per month, flagging expired partitions."""
    monthly_archive = MonthlyArchive(spark, archive_path)
    dispositions, alarms = read_tables(spark, data_dir, "dispositions", "alarms")
    archive_dispositions(
        monthly_archive,
        dispositions,
        alarms,
        as_of,
        f"{archive_path.rstrip('/')}-quarantine",
    )
    monthly_counts = (
        monthly_archive.read().groupBy("alarm_month").count().orderBy("alarm_month")
    )
    return monthly_counts.withColumn(
        "expired", col("alarm_month") < first_retained_month(as_of)
    )


def search(
    spark: SparkSession,
    archive_path: str,
    camera_id: str,
    start: str,
    end: str,
    outcome: str | None = None,
) -> DataFrame:
    """Return a camera's archived dispositions in a time window, newest first."""
    matches = search_camera(
        MonthlyArchive(spark, archive_path), int(camera_id), start, end, outcome
    )
    return matches.orderBy(desc("alarm_ts"))


def recent(
    spark: SparkSession,
    store_path: str,
    camera_id: str,
    limit: int = DEFAULT_READ_LIMIT,
) -> DataFrame:
    """Return a camera's most recent stored alarms, oldest first."""
    return recent_events(
        AlarmStore(spark, store_path).alarms(), limit, camera_id
    ).orderBy("seq_no")


def lookup(spark: SparkSession, store_path: str, alarm_ids: Sequence[str]) -> DataFrame:
    """Return the stored alarms with the given IDs."""
    return AlarmStore(spark, store_path).lookup(alarm_ids).orderBy("alarm_id")


def lost_alarms(spark: SparkSession, store_path: str) -> DataFrame:
    """Return alarms that appear only in rejected requests, most recently rejected first."""
    missing_alarms = AlarmStore(spark, store_path).trace_rejected().filter("NOT found")
    return missing_alarms.select(
        "alarm_id", "rejected_requests", "last_rejected_at"
    ).orderBy(desc("last_rejected_at"))


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Argument names match job parameters, and omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="watchfloor", description="Spark jobs for camera alarms."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, summary: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    query_parser = add_command(
        "query", run_query, "run a ready-made query over a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="save the result as Parquet instead of showing it"
    )

    summary = "export numbered events and anomalous cameras from an alarm CSV"
    group_parser = add_command(
        "group-alarms",
        group_alarms,
        summary,
        "input_path",
        "events_path",
        "anomalies_path",
    )
    group_parser.add_argument("--gap-seconds", type=int)
    group_parser.add_argument("--quarantine-path")
    group_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a broken record or a time without a zone",
    )

    summary = "save the sound records of alarm CSV files, and quarantine the lines that stray quotes have broken"
    screen_parser = add_command(
        "screen-csv", screen, summary, "input_path", "records_path"
    )
    screen_parser.add_argument("--quarantine-path")
    screen_parser.add_argument(
        "--max-field", type=int, help="the most code points that a field may have"
    )
    screen_parser.add_argument(
        "--strict", action="store_true", help="stop on the first fault"
    )

    summary = "group an alarm CSV, and show the daily events of each anomalous camera"
    review_parser = add_command(
        "review-anomalies",
        review_anomalies,
        summary,
        "input_path",
        "events_path",
        "anomalies_path",
    )
    review_parser.add_argument("--gap-seconds", type=int)

    checksum_parser = add_command(
        "checksum",
        recent_count_checksum,
        "sum the trailing counts of an alarm CSV",
        "csv_path",
    )
    checksum_parser.add_argument("--window-seconds", type=float)
    checksum_parser.add_argument(
        "--limit", type=int, help="use only this many rows from the start"
    )

    ingest_parser = add_command(
        "ingest",
        ingest,
        "load a request log into a store",
        "requests_path",
        "store_path",
    )
    ingest_parser.add_argument("--log-format", choices=["parquet", "json"])

    add_command(
        "sql",
        run_sql_file,
        "run a Spark SQL file over the relational tables",
        "data_dir",
        "sql_file",
    )
    add_command(
        "backfill",
        backfill,
        "load an alarm CSV into a store",
        "csv_path",
        "store_path",
        "received_at",
    )
    add_command(
        "archive",
        update_archive,
        "add dispositions to the monthly archive",
        "data_dir",
        "archive_path",
        "as_of",
    )
    add_command(
        "snapshots",
        snapshot_reports,
        "save the five standard reports",
        "data_dir",
        "output_dir",
    )

    summary = "show a camera's archived dispositions"
    add_command(
        "search", search, summary, "archive_path", "camera_id", "start", "end"
    ).add_argument("--outcome")

    recent_parser = add_command(
        "recent",
        recent,
        "show a camera's newest stored alarms",
        "store_path",
        "camera_id",
    )
    recent_parser.add_argument("--limit", type=int)

    add_command(
        "lookup", lookup, "show stored alarms by id", "store_path"
    ).add_argument("alarm_ids", nargs="+")
    add_command(
        "lost",
        lost_alarms,
        "show the alarms that only rejected requests named",
        "store_path",
    )

    stream_parser = add_command(
        "stream", run_live, "run a streaming job on the files that arrive in an inbox"
    )
    stream_parser.add_argument("name", choices=sorted(STREAMING_JOBS))
    stream_parser.add_argument(
        "inbox", help="holds one folder per feed, named like the feed's table"
    )
    stream_parser.add_argument(
        "home", help="the folder for the job's checkpoints and tables"
    )
    stream_parser.add_argument(
        "--data-dir",
        help="the folder of the static tables, for jobs that look rows up in them",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("watchfloor").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = arguments.pop("job")(spark, **arguments)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
