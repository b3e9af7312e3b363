"""Parquet file layouts that organize the rows of each write for data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from watchfloor.sources.files import make_directory
from watchfloor.sources.tables import create_parquet_writer

_PARTITION_COLUMN = "is_index"

# A lookup reads the dictionaries of every row group it touches, so keep them about as small as the data pages.
_DICTIONARY_BYTES = 16 * 2**10


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a Parquet table, with each file sorted by ``sort_by``.

    Set ``page_rows`` for tables that serve point lookups: files then hold disjoint sort key ranges in pages of that
    many rows, so each lookup reads about one page. With ``index_by``, the same write also produces a secondary index
    sorted by those columns, containing only the ``index_by``, ``sort_by`` and ``index_with`` columns.
    """

    sort_by: Sequence[str] = ()
    page_rows: int | None = None
    index_by: Sequence[str] = ()
    index_with: Sequence[str] = ()

    def write(self, df: DataFrame, folder: str, in_ranges: bool = False) -> None:
        """Write a DataFrame to a new directory. ``in_ranges`` range-partitions the files even without ``page_rows``."""
        if self.index_by:
            for partition_path in (self.rows_folder(folder), self.index_folder(folder)):
                make_directory(df.sparkSession, partition_path)
            writer = (
                create_parquet_writer(self._with_index(df))
                .partitionBy(_PARTITION_COLUMN)
                .mode("append")
            )
        elif self.sort_by:
            sort_fn = (
                df.orderBy if in_ranges or self.page_rows else df.sortWithinPartitions
            )
            writer = create_parquet_writer(sort_fn(*self.sort_by))
        else:
            writer = create_parquet_writer(df)
        writer.options(**self._page_options()).save(folder)

    def rows_folder(self, folder: str) -> str:
        return f"{folder}/{_PARTITION_COLUMN}=false" if self.index_by else folder

    def index_folder(self, folder: str) -> str:
        """Return the index directory, falling back to the data directory if there is no index."""
        return f"{folder}/{_PARTITION_COLUMN}=true" if self.index_by else folder

    def _with_index(self, df: DataFrame) -> DataFrame:
        is_index = col(_PARTITION_COLUMN)
        index_cols = {*self.index_by, *self.sort_by, *self.index_with}
        exploded = df.withColumn(_PARTITION_COLUMN, explode(lit([False, True])))
        masked = exploded.withColumns(
            {
                name: when(~is_index, col(name))
                for name in df.columns
                if name not in index_cols
            }
        )
        return masked.orderBy(
            is_index,
            *(when(is_index, col(name)) for name in self.index_by),
            *self.sort_by,
        )

    def _page_options(self) -> dict[str, int | bool]:
        if not self.page_rows:
            return {}
        return {
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": self.page_rows,
            "parquet.size.statistics.enabled": False,
            "parquet.dictionary.page.size": _DICTIONARY_BYTES,
        }
