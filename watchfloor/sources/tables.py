"""Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegralType, LongType, StructType

from watchfloor.schemas import RELATIONAL_TABLES, SCHEMAS
from watchfloor.sources.files import SUCCESS_MARKER_OPTIONS, get_total_size

# Parquet is split at row group boundaries, and row groups are rarely smaller than this.
_MIN_SPLIT_BYTES = 8 * 2**20

_SMALL_SCAN_MAX_FILES = 64


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until a query runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def is_scan_smaller_than(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is known to read only a few files totaling less than ``max_bytes``."""
    files = df.inputFiles()
    return (
        0 < len(files) <= _SMALL_SCAN_MAX_FILES
        and sum(get_total_size(df.sparkSession, unquote(uri)) for uri in files)
        < max_bytes
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to give every core a split. Useful before expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if is_scan_smaller_than(df, parallelism * _MIN_SPLIT_BYTES)
        else df
    )


def validate_schema(label: str, actual_schema: StructType, expected_ddl: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Narrower integers are accepted for ``bigint``."""
    errors = []
    for field in StructType.fromDDL(expected_ddl):
        if field.name not in actual_schema.names:
            errors.append(f"column {field.name} is missing")
            continue
        actual_type = actual_schema[field.name].dataType
        expected_type = field.dataType
        if actual_type != expected_type and not (
            expected_type == LongType() and isinstance(actual_type, IntegralType)
        ):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{label}: {'; '.join(errors)}")


def register_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RELATIONAL_TABLES
) -> dict[str, DataFrame]:
    """Validate the tables' stored schemas, then register each table as a temp view for ``spark.sql``.

    No view is replaced unless all tables pass validation.
    """
    tables = {name: read_table(spark, data_dir, name) for name in names}
    for name in tables:
        validate_schema(
            name,
            spark.read.parquet(get_table_path(data_dir, name)).schema,
            SCHEMAS[name],
        )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def bucket_by_alarm(df: DataFrame, name: str, path: str, num_buckets: int) -> DataFrame:
    """Append a fact table's rows to a catalog table bucketed by ``alarm_id``, and return that table.

    Most reports join alarms, dispositions and predictions on that key. Tables with the same number of
    buckets join without a shuffle, so the up-front shuffle pays off when they are queried more than once.
    """
    writer = (
        create_parquet_writer(df.repartition(num_buckets, "alarm_id"))
        .bucketBy(num_buckets, "alarm_id")
        .sortBy("alarm_id")
    )
    writer.mode("append").saveAsTable(name, path=path)
    return df.sparkSession.table(name)


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    target_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.range(0).select().limit(0).to(target_schema)


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(**SUCCESS_MARKER_OPTIONS)
