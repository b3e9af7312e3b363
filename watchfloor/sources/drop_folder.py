"""Readers for the drop folder: many small CSV exports from recorders, each with its own header.

Each file is read as one row of ``file_name``, ``delivered_at`` and ``content``, and files are distributed across tasks.
Parsing and validation are row-level operations, so they need no shuffle and also work on streaming DataFrames.
Each file must fit in a task's memory; for large files, use :mod:`watchfloor.sources.alarm_csv`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from watchfloor.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from watchfloor.functions.times import parse_zoned_timestamp
from watchfloor.operators.frames import with_column_evaluated_once
from watchfloor.sources.alarm_csv import CSV_COLUMNS
from watchfloor.sources.files import (
    decode_path,
    get_file_sizes,
    get_file_system,
    is_hidden,
    list_names,
    make_directory,
)
from watchfloor.sources.workspace import materialize, create_scratch_dir

# Prepended to staged file names so that they never start with an underscore or a dot.
_VISIBLE_PREFIX = "v"


class DropFolder:
    """A landing directory that files are moved into once fully written.

    Spark's readers skip zero-byte files and names that start with ``_`` or ``.``. :meth:`sweep` finds those through
    the file system API and writes a readable copy of each to the ``annex`` staging directory, which is also read.
    """

    def __init__(self, spark: SparkSession, path: str, annex: str) -> None:
        self.spark = spark
        self.path = path
        self.annex = annex
        make_directory(spark, annex)

    def read(self) -> DataFrame:
        """Read all files currently in the directory."""
        self.sweep()
        return self._files(lambda folder: self.spark.read.text(folder, wholetext=True))

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream incoming files, oldest first. Files that Spark skips appear after the next :meth:`sweep`."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._files(
            lambda folder: self.spark.readStream.options(**options).text(
                folder, wholetext=True
            )
        )

    def sweep(self) -> None:
        skipped = {
            name
            for name, size in get_file_sizes(self.spark, self.path).items()
            if is_hidden(name) or not size
        }
        staged = {
            name.removeprefix(_VISIBLE_PREFIX)
            for name in list_names(self.spark, self.annex, f"{_VISIBLE_PREFIX}*")
        }
        for name in sorted(skipped - staged):
            self._add_stand_in(name)

    def _add_stand_in(self, name: str) -> None:
        """Atomically stage a copy of a file, preserving its modification time. An empty file becomes one empty line."""
        source_fs, source_path = get_file_system(self.spark, f"{self.path}/{name}")
        status = source_fs.getFileStatus(source_path)
        fs, temp_path = get_file_system(self.spark, f"{self.annex}/_{uuid.uuid4().hex}")
        with closing(source_fs.open(source_path)) as input_stream, closing(
            fs.create(temp_path)
        ) as output_stream:
            if not input_stream.transferTo(output_stream):
                output_stream.writeBytes("\n")
        fs.setTimes(temp_path, status.getModificationTime(), -1)
        if not fs.rename(
            temp_path,
            get_file_system(self.spark, f"{self.annex}/{_VISIBLE_PREFIX}{name}")[1],
        ):
            raise OSError(f"could not put a stand-in for {name} into {self.annex}")

    def _files(self, read_text: Callable[[str], DataFrame]) -> DataFrame:
        file_name = decode_path("_metadata.file_name")
        other_cols = col("_metadata.file_modification_time").alias("delivered_at"), col(
            "value"
        ).alias("content")
        staged_files = read_text(self.annex).select(
            substr(file_name, lit(len(_VISIBLE_PREFIX) + 1)), *other_cols
        )
        return (
            read_text(self.path)
            .select(file_name.alias("file_name"), *other_cols)
            .union(staged_files)
        )


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with typed ``records``, ``missing_columns`` and a strict validation ``verdict``.

    The verdict is ``empty``, ``missing_column``, ``bad_timestamp`` or ``accepted``. For the first two,
    ``records``, ``record_count`` and ``bad_time_count`` are null.
    """
    content = coalesce("content", lit(""))
    with_header = with_column_evaluated_once(
        files, "header", transform(split_fields(first_record(content)), unquote)
    )
    indices = struct(
        *(_last_index_of(col("header"), name).alias(name) for name in CSV_COLUMNS)
    )
    missing = array_except(array(*map(lit, CSV_COLUMNS)), "header")
    with_indices = with_column_evaluated_once(
        with_header, "places", indices
    ).withColumn("missing_columns", missing)

    records = F.filter(split_records(content), lambda _, index: index > 0)
    for step in (split_fields, _select_fields, _parse_fields):
        records = transform(records, step)
    parsed = with_column_evaluated_once(
        with_indices, "records", when(F.size("missing_columns") == 0, records)
    )

    invalid_ts_count = array_size(
        F.filter("records", lambda record: record["alarm_ts"].isNull())
    )
    verdict = (
        when(first_record(content) == "", "empty")
        .when(col("records").isNull(), "missing_column")
        .when(col("bad_time_count") > 0, "bad_timestamp")
        .otherwise("accepted")
    )
    counts = {
        "record_count": array_size("records").cast("long"),
        "bad_time_count": invalid_ts_count.cast("long"),
    }
    return (
        parsed.withColumns(counts)
        .withColumn("verdict", verdict)
        .drop("content", "header", "places")
    )


def _last_index_of(header: Column, name: str) -> Column:
    return (F.size(header) - array_position(reverse(header), name)).cast("int")


def _select_fields(fields: Column) -> Column:
    """Select a record's required fields as a struct, defaulting missing fields to empty strings."""
    values = {
        name: coalesce(get(fields, col("places")[name]), lit(""))
        for name in CSV_COLUMNS
    }
    return struct(*(unquote(value).alias(name) for name, value in values.items()))


def _parse_fields(record: Column) -> Column:
    string_fields = (
        record[name].alias(name) for name in ("alarm_id", "camera_id", "alarm_type")
    )
    return struct(
        *string_fields, parse_zoned_timestamp(record["timestamp"]).alias("alarm_ts")
    )


def explode_alarm_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record. ``alarm_ts`` is null where the timestamp is invalid."""
    return parsed.select("file_name", "delivered_at", inline("records"))


def read_alarm_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read a directory permissively.

    Return all records from files with a complete header, and the remaining files with their rejection reasons.
    """
    parsed = materialize(
        parse_files(
            DropFolder(spark, folder, create_scratch_dir(spark, "unlisted")).read()
        )
    )
    rejected_files = parsed.filter(F.size("missing_columns") > 0)
    return explode_alarm_records(parsed), rejected_files.select(
        "file_name", "verdict", "missing_columns"
    )
