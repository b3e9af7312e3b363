"""An append-only set of hashes, stored as LSM-style levels of sorted runs.

A run is a bucketed Parquet table sorted by ``hash``. All runs share the same bucketing, so Spark can sort-merge join
a batch against them as it scans them. Only compaction shuffles and sorts an entry again, once per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators.frames import no_broadcast, stack
from watchfloor.session import SHUFFLE_PARTITIONS_KEY, sql_settings
from watchfloor.sources.files import finished_subfolders, list_names
from watchfloor.sources.tables import create_parquet_writer

# Let the planner rely on the bucketing and sort order of a single run, but not of a union of runs.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


class SortedRuns:
    """Stores each distinct ``hash`` with the ``keeper`` from the first batch that contained it.

    Batches are numbered from 0, and each adds a run at level 0. A run at level ``n`` covers ``fan_in ** n`` batches:
    once a level has ``fan_in`` runs, they are compacted into one run at the next level. The runs that a batch is
    joined against therefore depend only on its id, and their number grows logarithmically with it. ``buckets``
    defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        self._buckets = buckets or int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))

    def add(self, batch_id: int, entries: DataFrame) -> DataFrame:
        """Store and return the ``entries`` whose hash is not in an earlier batch. Expects one entry per hash.

        Retrying the latest batch supersedes the previous attempt.
        """
        with sql_settings(
            self._spark,
            {**_BUCKETED_SCAN_CONF, SHUFFLE_PARTITIONS_KEY: str(self._buckets)},
        ):
            for batch_range in self.spans(batch_id):
                entries = entries.join(
                    no_broadcast(self._compacted(batch_range)), "hash", "left_anti"
                )
            return self._write(range(batch_id, batch_id + 1), entries)

    def spans(self, num_batches: int) -> list[range]:
        """Return the batch range covered by each run after ``num_batches`` batches, highest level first."""
        spans, run_size = [], 1
        while num_batches:
            if num_batches % (run_size * self._fan_in):
                spans.append(range(num_batches - run_size, num_batches))
                num_batches -= run_size
            else:
                run_size *= self._fan_in
        return spans[::-1]

    def _compacted(self, batch_range: range) -> DataFrame:
        runs = self._parts(batch_range)
        return (
            runs[0]
            if len(runs) == 1
            else self._write(
                batch_range, stack(runs).repartition(self._buckets, "hash")
            )
        )

    def _parts(self, batch_range: range) -> list[DataFrame]:
        """Return the run covering ``batch_range``, or its lower-level runs if they are not yet compacted."""
        if attempts := finished_subfolders(self._spark, self._folder(batch_range)):
            return [self._read(f"{self._folder(batch_range)}/{attempts[-1]}")]
        if len(batch_range) == 1:
            raise FileNotFoundError(f"{self._path} lacks batch {batch_range.start}")
        run_size = len(batch_range) // self._fan_in
        return [
            run
            for start in batch_range[::run_size]
            for run in self._parts(range(start, start + run_size))
        ]

    def _write(self, batch_range: range, entries: DataFrame) -> DataFrame:
        """Write a run to a folder named ``<attempt>.<bucket count>`` and read it back."""
        attempt = len(list_names(self._spark, self._folder(batch_range)))
        folder = f"{self._folder(batch_range)}/{attempt:06d}.{self._buckets}"
        writer = (
            create_parquet_writer(entries.select("hash", "keeper"))
            .bucketBy(self._buckets, "hash")
            .sortBy("hash")
        )
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, path=folder)
        return self._read(folder)

    def _read(self, folder: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {folder.rpartition('.')[2]} BUCKETS"
        with self._table_name() as table_name:
            ddl = f"CREATE TABLE {table_name} (hash binary, keeper bigint) USING parquet {bucket_spec}"
            self._spark.sql(ddl + " LOCATION {folder}", folder=folder)
            return self._spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only reads bucketing metadata from its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _folder(self, batch_range: range) -> str:
        return f"{self._path}/{batch_range.start:08d}-{batch_range.stop - 1:08d}"
