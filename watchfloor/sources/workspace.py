"""Intermediate results, stored in the shared directory configured by ``spark.checkpoint.dir``.

Data stored there survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from watchfloor.session import is_local, sql_settings
from watchfloor.sources.files import get_file_system
from watchfloor.sources.tables import create_parquet_writer

# Let each task write to several partitions concurrently. Otherwise Spark first sorts its rows by partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only a local session may omit ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="watchfloor-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back, for use in iterative algorithms.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so in a loop their digit count grows
    exponentially until planning stalls. Reading from a table resets the estimate to the actual size.

    ``partition_by`` must be a low-cardinality column of short values with no empty strings. Each value gets its own
    directory, so filters on the column benefit from partition pruning. The partition column is returned last.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "step")
    writer = create_parquet_writer(rows).mode("append")
    if partition_by:
        with sql_settings(spark, _UNSORTED_WRITE_SETTINGS):
            writer.partitionBy(partition_by).save(path)
    else:
        writer.save(path)
    return spark.read.schema(rows.schema).parquet(path)
