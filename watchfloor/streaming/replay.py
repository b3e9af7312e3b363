"""Replay stored tables through a streaming job to test it on historical data, including restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from watchfloor.session import SHUFFLE_PARTITIONS_KEY, run_concurrently, sql_settings
from watchfloor.sources.files import get_file_system, get_total_size
from watchfloor.sources.tables import create_parquet_writer
from watchfloor.sources.workspace import create_scratch_dir
from watchfloor.streaming.base import (
    AVAILABLE_NOW,
    StreamJob,
    await_all,
    parquet_stream,
)

DEFAULT_BATCHES = 3

_BATCH_ROWS_PER_PARTITION = 500_000
_BYTES_PER_PARTITION = 2**20
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def compute_batch_boundaries(
    rows: DataFrame, time_col: str, num_batches: int = DEFAULT_BATCHES
) -> list[int]:
    """Return the timestamps, in epoch microseconds, that split rows into batches of roughly equal size."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    (boundaries,) = rows.agg(
        percentile_approx(unix_micros(time_col), percentiles, 30 * num_batches)
    ).first()
    return (boundaries or [])[:-1]


def assign_batch_number(time_col: str, boundaries: list[int]) -> Column:
    """Return each row's zero-based batch number. Rows with the same timestamp share a batch."""
    return sum(
        ((unix_micros(time_col) > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )


def replay(job: StreamJob, *feeds: tuple[DataFrame, str]) -> None:
    """Run a streaming job over static tables, each given as a (DataFrame, arrival time column) pair.

    The job is started, drained and stopped once per batch, and end of input is signaled with the last batch.
    Large tables are split into more batches so that each batch's state fits in executor memory.
    """
    spark = job.spark
    max_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    num_batches = max(
        DEFAULT_BATCHES,
        feeds[0][0].count() // (max_partitions * _BATCH_ROWS_PER_PARTITION) + 1,
    )
    boundaries = compute_batch_boundaries(*feeds[0], num_batches)
    sources = run_concurrently(
        spark,
        *(
            partial(_ReplaySource, df, assign_batch_number(time_col, boundaries))
            for df, time_col in feeds
        ),
    )
    # Each state store partition writes several files per batch, so use fewer partitions for small replays.
    num_partitions = min(
        max_partitions,
        sum(source.size for source in sources) // _BYTES_PER_PARTITION + 1,
    )
    for batch_number in range(num_batches):
        is_last = batch_number == num_batches - 1
        for source in sources:
            source.deliver(batch_number)
        if is_last:
            job.end_input()
        # Skip no-data micro-batches until the end: the next batch follows immediately and emits rows the watermark finalized.
        with sql_settings(
            spark,
            {
                SHUFFLE_PARTITIONS_KEY: str(num_partitions),
                _NO_DATA_BATCHES_KEY: str(is_last),
            },
        ):
            await_all(
                job.start(*(source.stream for source in sources), trigger=AVAILABLE_NOW)
            )


class _ReplaySource:
    """A file stream source that stages a table in batches and moves each into its input directory on demand."""

    def __init__(self, rows: DataFrame, batch_col: Column) -> None:
        self.spark = rows.sparkSession
        self.folder = create_scratch_dir(rows.sparkSession, "replay")
        create_parquet_writer(rows.withColumn("batch", batch_col)).partitionBy(
            "batch"
        ).save(f"{self.folder}/waiting")
        self.size = get_total_size(self.spark, self.folder)
        self.stream = parquet_stream(
            self.spark, f"{self.folder}/delivered", rows.schema
        )

    def deliver(self, batch_number: int) -> None:
        fs, staged_path = get_file_system(
            self.spark, f"{self.folder}/waiting/batch={batch_number}"
        )
        _, input_path = get_file_system(
            self.spark, f"{self.folder}/delivered/{batch_number}"
        )
        if fs.exists(staged_path) and not fs.rename(staged_path, input_path):
            raise OSError(f"could not deliver batch {batch_number} in {self.folder}")
