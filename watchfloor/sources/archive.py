"""The disposition archive: Parquet files partitioned by alarm month.

Monthly partitions make retention and time range queries cheap. Within a partition, files are sorted by camera
and time, so a query for one camera can use row group statistics to skip the rest.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from watchfloor.functions.times import utc_month
from watchfloor.schemas import SCHEMAS
from watchfloor.sources.files import get_file_system, list_names
from watchfloor.sources.tables import create_empty_table, create_parquet_writer
from watchfloor.sources.workspace import create_scratch_dir

ARCHIVE_SCHEMA = f"{SCHEMAS['disposition_history']}, alarm_month date"
ARCHIVE_KEY = ["alarm_id", "alarm_ts"]

_MONTH_PREFIX = "alarm_month="


class MonthlyArchive:
    """An append-only archive stored under ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def months(self) -> list[date]:
        """Return the first day of each stored month, in ascending order."""
        partition_names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(_MONTH_PREFIX)
        ]
        return [
            date.fromisoformat(name.removeprefix(_MONTH_PREFIX))
            for name in partition_names
        ]

    def month_folder(self, month: date) -> str:
        return f"{self.path}/{_MONTH_PREFIX}{month.isoformat()}"

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the archive. If ``months`` is given, only those partitions are listed and scanned."""
        stored_months = self.months()
        selected_months = (
            stored_months
            if months is None
            else sorted(set(months).intersection(stored_months))
        )
        if not selected_months:
            return create_empty_table(self.spark, ARCHIVE_SCHEMA)
        reader = self.spark.read.schema(ARCHIVE_SCHEMA).option("basePath", self.path)
        return reader.parquet(*map(self.month_folder, selected_months))

    def read_months_of(self, rows: DataFrame) -> DataFrame:
        """Read the monthly partitions that cover the ``alarm_ts`` values in ``rows``."""
        return self.read(
            month
            for (month,) in rows.select(utc_month("alarm_ts")).distinct().collect()
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Range partitioning spreads a large month or a high-volume camera across files."""
        columns = StructType.fromDDL(ARCHIVE_SCHEMA).names
        with_month = rows.withColumn("alarm_month", utc_month("alarm_ts")).select(
            *columns
        )
        sort_keys = ["alarm_month", "camera_id", desc("alarm_ts"), "alarm_id"]
        sorted_rows = with_month.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        create_parquet_writer(sorted_rows).mode("append").partitionBy(
            "alarm_month"
        ).save(self.path)


class WorkingArchive(MonthlyArchive):
    """A copy of archived rows in its own scratch directory, with support for dropping monthly partitions."""

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(
            rows.sparkSession, create_scratch_dir(rows.sparkSession, "archive")
        )
        self.append(rows)

    def drop_months_before(self, cutoff_month: date) -> list[date]:
        """Delete the partitions before ``cutoff_month`` and return their months."""
        expired_months = [month for month in self.months() if month < cutoff_month]
        for month in expired_months:
            fs, partition_path = get_file_system(self.spark, self.month_folder(month))
            fs.delete(partition_path, True)
        return expired_months
