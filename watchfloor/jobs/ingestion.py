"""The alarm store, its ingestion jobs, and a cache of the latest alarms per camera."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from watchfloor.functions.times import Instant, timestamp_lit
from watchfloor.operators.frames import collect_timestamp_literals
from watchfloor.operators.ordered import last_per_key, with_global_row_number
from watchfloor.operators.raw_alarms import rejected_rows
from watchfloor.operators.recent import (
    LIST_SCHEMA,
    validate_list_size,
    explode_alarm_lists,
    build_recent_lists,
    refresh_recent_lists,
)
from watchfloor.operators.requests import (
    accepted_payloads,
    extract_rejected_alarm_ids,
    validate_write_requests,
    receipts,
    rejected_requests,
)
from watchfloor.operators.upserts import (
    STORE_COLUMNS,
    validate_csv_rows,
    latest_incoming_per_alarm,
)
from watchfloor.schemas import SCHEMAS
from watchfloor.session import run_concurrently
from watchfloor.sources.alarm_csv import read_alarm_csv
from watchfloor.sources.tables import create_empty_table, repartition_if_small
from watchfloor.sources.versioned import NO_VERSION, KeyedTable, listing_once
from watchfloor.sources.workspace import materialize

# Each stored alarm records the last payload that wrote it, to detect replayed requests. Backfills preserve these columns.
_PAYLOAD_ORDER_COLUMNS = ["requested_at", "request_id", "payload_index"]
_ALARMS_SCHEMA = f"{SCHEMAS['alarm_events']}, requested_at timestamp, request_id bigint, payload_index int"
_RECEIPTS_SCHEMA = (
    "request_id bigint, status string, ingested_count bigint, first_bad_index int"
)
_REJECTED_REQUESTS_SCHEMA = f"{SCHEMAS['api_requests']}, reason string"
_REJECTED_ROWS_SCHEMA = f"{SCHEMAS['raw_alarms']}, reason string"

# Approximate page size. A point lookup of an alarm or an alarm list reads one page.
_ALARMS_PER_PAGE = 256


class AlarmStore:
    """A store under ``path`` with one row per alarm id, plus the receipts and quarantined records of each load.

    Loads are atomic: the alarms table is written last, and that write commits the load.
    Alarms are clustered by camera and time, and the same write adds a narrow index from alarm id to those columns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        cluster_columns = ["camera_id", "event_ts"]
        self.table = KeyedTable(
            spark,
            f"{path}/alarms",
            _ALARMS_SCHEMA,
            ["alarm_id"],
            cluster_columns,
            page_rows=_ALARMS_PER_PAGE,
        )
        self._receipts = KeyedTable(
            spark, f"{path}/receipts", _RECEIPTS_SCHEMA, ["request_id"]
        )
        self._rejected_requests = KeyedTable(
            spark,
            f"{path}/rejected_requests",
            _REJECTED_REQUESTS_SCHEMA,
            ["request_id"],
        )
        self._rejected_rows = KeyedTable(
            spark,
            f"{path}/rejected_rows",
            _REJECTED_ROWS_SCHEMA,
            ["line_no", "received_at"],
        )

    def create_if_missing(self, alarms: DataFrame | None = None) -> AlarmStore:
        """Create the store, seeded with ``alarms`` if given. Does nothing if the store already exists."""
        if self.table.version == NO_VERSION:
            alarms = (
                create_empty_table(self.spark, SCHEMAS["alarm_events"])
                if alarms is None
                else alarms
            )
            self.table.replace(
                0, alarms.withColumns(dict.fromkeys(_PAYLOAD_ORDER_COLUMNS, lit(None)))
            )
        return self

    def alarms(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).select(*STORE_COLUMNS)

    def lookup(
        self, ids: DataFrame | Iterable[str] | str, version: int | None = None
    ) -> DataFrame:
        """Look up alarms by a single id, an iterable of ids, or a DataFrame with an ``alarm_id`` column.

        Unknown ids return no row. Each id reads one index page and one data page, regardless of the store's size.
        """
        if isinstance(ids, DataFrame):
            lookup_keys = materialize(ids.select("alarm_id"))
        else:
            id_array = pa.array(
                [ids] if isinstance(ids, str) else list(ids), pa.string()
            )
            lookup_keys = self.spark.createDataFrame(pa.table({"alarm_id": id_array}))
        return self.table.matching(
            lookup_keys, self.table.version if version is None else version
        ).select(*STORE_COLUMNS)

    def trace_rejected(self) -> DataFrame:
        """Return the alarms referenced by rejected requests, with ``found`` set for those that exist in the store."""
        rejected_ids = materialize(extract_rejected_alarm_ids(self.rejected_requests()))
        stored = (
            self.lookup(rejected_ids)
            .select(lit(True).alias("found"), "*")
            .drop("metadata")
        )
        return rejected_ids.join(stored, "alarm_id", "left").fillna(False, ["found"])

    def receipts(self) -> DataFrame:
        return self._committed(self._receipts)

    def rejected_requests(self) -> DataFrame:
        return self._committed(self._rejected_requests)

    def rejected_rows(self) -> DataFrame:
        return self._committed(self._rejected_rows)

    def ingest(self, requests: DataFrame) -> DataFrame:
        """Validate write requests and upsert the accepted ones. Replaying a request has no effect.

        Returns each alarm referenced by an accepted request, as stored immediately after this load.
        """
        return self.apply(materialize(validate_write_requests(requests)))

    def apply(self, validated: DataFrame) -> DataFrame:
        """Like :meth:`ingest`, but for already validated requests. The input is read several times."""
        with listing_once(self.path):
            version = self._begin_load()
            *_, (earliest,) = run_concurrently(
                self.spark,
                lambda: self._receipts.upsert(version, receipts(validated)),
                lambda: self._rejected_requests.upsert(
                    version, rejected_requests(validated)
                ),
                lambda: collect_timestamp_literals(validated, F.min("received_at")),
            )
            payloads = accepted_payloads(validated)
            self.table.upsert(
                version, _get_pending_upserts(payloads, self._requested_since(earliest))
            )
            referenced_alarms = self._requested_since(earliest).join(
                payloads, "alarm_id", "left_semi"
            )
        return last_per_key(referenced_alarms, ["alarm_id"], ["batch"]).select(
            *STORE_COLUMNS
        )

    def backfill(self, raw: DataFrame) -> None:
        """Validate raw CSV rows with the payload rules and upsert the last valid line for each alarm id."""
        with listing_once(self.path):
            version = self._begin_load()
            validated = materialize(validate_csv_rows(raw))
            self._rejected_rows.upsert(version, rejected_rows(validated))
            latest_rows = latest_incoming_per_alarm(
                validated.filter(col("reason").isNull()), ["line_no"]
            )
            alarms = latest_rows.withColumns(
                {"event_ts": col("alarm_ts"), "metadata": lit(None)}
            )
            payload_history = (
                self.table.all_versions()
                .select("alarm_id", *_PAYLOAD_ORDER_COLUMNS)
                .dropna()
            )
            last_payloads = last_per_key(
                payload_history, ["alarm_id"], _PAYLOAD_ORDER_COLUMNS
            )
            self.table.upsert(version, alarms.join(last_payloads, "alarm_id", "left"))

    def _begin_load(self) -> int:
        """Return the next version number, after clearing anything an interrupted load wrote under it."""
        version = self.create_if_missing().table.version + 1
        for table in (self._receipts, self._rejected_requests, self._rejected_rows):
            if table.changes.last_batch() == version:
                table.upsert(version, table.read().limit(0))
        return version

    def _committed(self, table: KeyedTable) -> DataFrame:
        return table.read(self.table.version).drop("batch")

    def _requested_since(self, earliest: Column) -> DataFrame:
        """Return row versions requested at or after ``earliest``. For in-order requests, all older files are skipped."""
        return self.table.all_versions().filter(col("requested_at") >= earliest)


def _get_pending_upserts(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest payload for each alarm, unless that payload or a later one has already been applied."""
    arrival_order = struct(*_PAYLOAD_ORDER_COLUMNS)
    seen = stored.select(
        col("alarm_id").alias("seen_id"), arrival_order.alias("seen_arrival")
    )
    is_stale = (col("alarm_id") == col("seen_id")) & (
        arrival_order <= col("seen_arrival")
    )
    return (
        latest_incoming_per_alarm(payloads)
        .withColumn("requested_at", col("received_at"))
        .join(seen, is_stale, "left_anti")
    )


class LatestAlarmsCache:
    """The latest ``size`` alarms per camera, materialized alongside a store so that reads avoid a full scan."""

    def __init__(self, store: AlarmStore, size: int) -> None:
        self.store = store
        self.size = validate_list_size(size)
        path = f"{store.path}/newest_{size}"
        page_rows = max(_ALARMS_PER_PAGE // size, 1)
        self.table = KeyedTable(
            store.spark,
            path,
            LIST_SCHEMA,
            ["camera_id"],
            ["camera_id"],
            page_rows=page_rows,
        )

    def refresh(self) -> None:
        """Apply all loads committed since the last refresh, rewriting only the affected lists."""
        with listing_once(self.store.path):
            cached_version = self.table.version
            version = self.store.table.version
            if cached_version == version:
                return
            # Rebuild fully if the store was compacted since the last refresh, as that version may have been cleaned up.
            if (
                cached_version == NO_VERSION
                or self.store.table.last_compaction > cached_version
            ):
                self.table.replace(
                    version, build_recent_lists(self.store.alarms(version), self.size)
                )
            else:
                self.table.upsert(version, self._touched_lists(cached_version, version))

    def entries(self) -> DataFrame:
        """Return one row per camera and cached alarm, with ``seq_no`` counting from the oldest."""
        return explode_alarm_lists(self.table.read().drop("batch"))

    def _touched_lists(self, cached_version: int, version: int) -> DataFrame:
        """Recompute the lists for each changed alarm's current and previous camera. No other lists are read."""
        alarms_table = self.store.table
        changed = alarms_table.changed(cached_version, version)
        replaced = alarms_table.locate(changed.select("alarm_id"), cached_version)
        cameras = materialize(
            changed.select("camera_id").union(replaced.select("camera_id")).distinct()
        )
        lists = self.table.matching(cameras).drop("batch")
        return refresh_recent_lists(
            lists,
            changed,
            lambda incomplete: alarms_table.matching(incomplete, version),
            self.size,
        )


def ingest_requests(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    log_format: str = "parquet",
) -> AlarmStore:
    """Load a request log (``parquet`` or ``json`` lines) into a store, creating the store if needed."""
    log = spark.read.load(
        requests_path, log_format, SCHEMAS["api_requests"], mode="FAILFAST"
    )
    store = AlarmStore(spark, store_path)
    store.ingest(repartition_if_small(log))
    return store


def backfill_from_csv(
    spark: SparkSession, csv_path: str, store_path: str, received_at: Instant
) -> AlarmStore:
    """Load an alarm CSV that was received at the given time into the store at ``store_path``."""
    rows = (
        read_alarm_csv(spark, csv_path)
        .orderBy("file_no", "line_no")
        .drop("file_no", "line_no")
    )
    store = AlarmStore(spark, store_path)
    store.backfill(
        with_global_row_number(rows, "line_no").withColumn(
            "received_at", timestamp_lit(received_at)
        )
    )
    return store
