"""Parquet tables versioned by batch number.

Each batch is an ordinary Spark write to a new directory, and readers only use directories whose write has
committed. Batches are therefore atomic, and rewriting a batch number supersedes the earlier attempt,
which makes restarted jobs idempotent. A table supports one writer at a time.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import last_per_key
from watchfloor.operators.restriction import SemiJoinFilter
from watchfloor.sources.files import finished_subfolders, list_names, get_total_size
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.tables import create_empty_table
from watchfloor.sources.workspace import materialize

NO_VERSION = -1

# Maps the root of each active `listing_once` block to the cached directory listings under it.
_LISTING_CACHE: dict[str, dict[str, list[str]]] = {}


@contextmanager
def listing_once(home: str) -> Iterator[None]:
    """Cache directory listings under ``home`` within the block. No other process may modify them meanwhile."""
    is_outermost = home not in _LISTING_CACHE
    _LISTING_CACHE.setdefault(home, {})
    try:
        yield
    finally:
        if is_outermost:
            del _LISTING_CACHE[home]


class BatchLog:
    """An append-only table. Rows read from it include their ``batch`` number.

    Batch directories are nested by digit: batch 1234 is stored under ``04/1/2/3``. Finding the latest batches
    therefore lists only a few directories of ten entries, regardless of the total number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: TableLayout = TableLayout(),
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.schema = StructType.fromDDL(f"{schema}, batch bigint")

    def folders(
        self, after: int = NO_VERSION, through: int | None = None
    ) -> dict[int, str]:
        """Map each batch in ``(after, through]`` to the directory of its latest committed attempt."""
        return dict(sorted(self._newest_first(after, through)))

    def last_batch(self, through: int | None = None) -> int:
        return next(
            (batch_id for batch_id, _ in self._newest_first(NO_VERSION, through)),
            NO_VERSION,
        )

    def write(self, batch_id: int, rows: DataFrame, in_ranges: bool = False) -> None:
        parent_dirs = [f"{len(str(batch_id)):02d}", *str(batch_id)[:-1]]
        prefix = f"{batch_id:012d}."
        attempts = list_names(
            self.spark, "/".join([self.path, *parent_dirs]), f"{prefix}*"
        )
        path_parts = [
            *parent_dirs,
            f"{prefix}{max((int(name[len(prefix) :]) for name in attempts), default=0) + 1:06d}",
        ]
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        typed_df = rows.withColumn("batch", lit(batch_id)).selectExpr(*casts)
        self.layout.write(typed_df, "/".join([self.path, *path_parts]), in_ranges)
        for depth, name in enumerate(path_parts):
            if name not in (
                listing := self._listings().get(
                    "/".join([self.path, *path_parts[:depth]]), []
                )
            ):
                insort(listing, name)

    def read(self, after: int = NO_VERSION, through: int | None = None) -> DataFrame:
        return self.read_folders(self.folders(after, through).values())

    def read_folders(self, folders: Collection[str], index: bool = False) -> DataFrame:
        """Read the rows in the given batch directories, or their index entries if ``index`` is set."""
        if not folders:
            return create_empty_table(self.spark, self.schema)
        resolve_path = self.layout.index_folder if index else self.layout.rows_folder
        return self.spark.read.schema(self.schema).parquet(*map(resolve_path, folders))

    def read_last(self, through: int | None = None) -> DataFrame:
        """Read only the latest batch."""
        batch_id = self.last_batch(through)
        return self.read(batch_id - 1, batch_id)

    def _newest_first(
        self, after: int, through: int | None
    ) -> Iterator[tuple[int, str]]:
        """Yield ``(batch_id, directory)`` newest first, listing directories lazily and pruning those out of range."""

        def overlaps_range(first_id: int, count: int) -> bool:
            return first_id + count - 1 > after and (
                through is None or first_id <= through
            )

        def walk(folder: str, first_id: int, count: int) -> Iterator[tuple[int, str]]:
            if not overlaps_range(first_id, count):
                return
            if count > 10:
                for digit in reversed(self._listed(folder, _list_numbered_subdirs)):
                    yield from walk(
                        f"{folder}/{digit}",
                        first_id + int(digit) * count // 10,
                        count // 10,
                    )
            else:
                attempts = {
                    int(name.split(".")[0]): name
                    for name in self._listed(folder, finished_subfolders)
                }
                for batch_id, name in reversed(attempts.items()):
                    if overlaps_range(batch_id, 1):
                        yield batch_id, f"{folder}/{name}"

        for num_digits in reversed(self._listed(self.path, _list_numbered_subdirs)):
            yield from walk(f"{self.path}/{num_digits}", 0, 10 ** int(num_digits))

    def _listed(
        self, folder: str, list_folder: Callable[[SparkSession, str], list[str]]
    ) -> list[str]:
        listings = self._listings()
        if folder not in listings:
            listings[folder] = list_folder(self.spark, folder)
        return listings[folder]

    def _listings(self) -> dict[str, list[str]]:
        return next(
            (
                cache
                for root, cache in list(_LISTING_CACHE.items())
                if self.path.startswith(f"{root}/")
            ),
            {},
        )


def _list_numbered_subdirs(spark: SparkSession, folder: str) -> list[str]:
    return list_names(spark, folder, "[0-9]*")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change batches.

    An upsert writes only the changed rows, regardless of table size, and reads merge them into the
    snapshot. Every ``compact_every`` batches the changes are compacted into one *digest*, which limits reads to a
    few directories. The snapshot itself is rewritten only once the changes reach a quarter of its size.

    ``sort_by`` and ``page_rows`` are passed to :class:`~watchfloor.sources.layout.TableLayout`. A table with small
    pages that isn't sorted by its keys also gets an index on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        compact_every: int = 24,
        page_rows: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.compact_every = compact_every
        index_by = keys if page_rows and list(sort_by) != self.keys else ()
        self.layout = TableLayout(
            sort_by, page_rows, index_by, index_with=["batch", "deleted"]
        )
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema, self.layout)
        self.changes = BatchLog(
            spark, f"{path}/changes", f"{schema}, deleted boolean", self.layout
        )
        self.digests = BatchLog(
            spark, f"{path}/digests", f"{schema}, deleted boolean", self.layout
        )

    @property
    def version(self) -> int:
        """The last committed batch number."""
        return max(self.snapshots.last_batch(), self.changes.last_batch())

    @property
    def last_compaction(self) -> int:
        """The oldest version that can be read without any superseded directory."""
        return max(self.snapshots.last_batch(), self.digests.last_batch())

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, range-partitioned by the sort order so filters can skip most files."""
        self.snapshots.write(version, rows, in_ranges=True)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Insert or replace ``rows``, one per key. A row with ``deleted`` set to true deletes its key."""
        # Only the latest batch can be retried, so all earlier batches are safe to compact.
        self._compact_if_due(version - 1)
        is_deleted = (
            coalesce("deleted", lit(False)) if "deleted" in rows.columns else lit(False)
        )
        self.changes.write(version, rows.withColumn("deleted", is_deleted))

    def add(self, version: int, increments: DataFrame) -> None:
        """Add ``increments`` to the rows of the previous version. All non-key columns must be counts."""
        increments = materialize(increments)
        previous_df = self.matching(increments.select(*self.keys), version - 1)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        self.upsert(
            version, stack([previous_df, increments]).groupBy(*self.keys).agg(*sums)
        )

    def changed(self, after: int, through: int | None = None) -> DataFrame:
        """Return the latest change for each key in the batches ``(after, through]``."""
        batch_dirs = self.changes.folders(after, through)
        changes_df = self.changes.read_folders(batch_dirs.values())
        return (
            last_per_key(changes_df, self.keys, ["batch"])
            if len(batch_dirs) > 1
            else changes_df
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), including the ``batch`` that wrote each row."""
        version = self.version if version is None else version
        base_version = self.snapshots.last_batch(version)
        snapshot_df = self.snapshots.read(base_version - 1, base_version)
        change_dirs = self._parts_since(base_version, version)
        if not change_dirs:
            return snapshot_df
        changes_df = self.changes.read_folders(change_dirs)
        upserts_df = (
            last_per_key(changes_df, self.keys, ["batch"])
            if len(change_dirs) > 1
            else changes_df
        ).filter("NOT deleted")
        return stack(
            [snapshot_df.join(changes_df, self.keys, "left_anti"), upserts_df]
        ).select(*snapshot_df.columns)

    def matching(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match a row of the materialized ``lookup_df`` on all its columns.

        Rows are filtered at the scan, before their versions are merged, so only matching rows are shuffled.
        """
        folders = self._live_folders(version)
        if not folders:
            return self.snapshots.read_folders([])
        versions_df = self.changes.read_folders(folders)
        version_keys = [*self.keys, "batch"]
        if not set(lookup_df.columns) <= set(self.keys):
            # A later version of a row may differ in the lookup columns. Later versions are never in the snapshot.
            matched_df = SemiJoinFilter(lookup_df)(versions_df)
            base_version = self.snapshots.last_batch(version)
            changes_df = self.changes.read_folders(
                self._parts_since(base_version, version), index=True
            )
            history_df = stack(
                [
                    matched_df.select(*version_keys),
                    SemiJoinFilter(matched_df[self.keys])(changes_df[version_keys]),
                ]
            )
            matched_df = matched_df.join(
                last_per_key(history_df, self.keys, ["batch"]),
                version_keys,
                "left_semi",
            )
        elif self.layout.index_by:
            matched_df = SemiJoinFilter(
                materialize(self.locate(lookup_df, version)), self.layout.sort_by
            )(versions_df)
        else:
            matched_df = last_per_key(
                SemiJoinFilter(lookup_df)(versions_df), self.keys, ["batch"]
            )
        return matched_df.filter("deleted IS NOT TRUE").select(
            *self.snapshots.schema.names
        )

    def locate(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up keys like :meth:`matching`, but read only the index and return the key, sort and batch columns."""
        columns = list(dict.fromkeys([*self.keys, *self.layout.sort_by, "batch"]))
        index_df = self.changes.read_folders(
            self._live_folders(version), index=True
        ).select(*columns, "deleted")
        latest_df = last_per_key(
            SemiJoinFilter(lookup_df)(index_df), self.keys, ["batch"]
        )
        return latest_df.filter("deleted IS NOT TRUE").select(*columns)

    def all_versions(self) -> DataFrame:
        """Return the current rows plus some superseded ones. Unlike :meth:`read`, any filter can be pushed down."""
        return self.changes.read_folders(self._live_folders())

    def superseded_folders(self) -> list[str]:
        """List the directories no longer needed to read the latest version, for storage-side cleanup."""
        committed = {
            folder
            for log in (self.snapshots, self.digests, self.changes)
            for folder in log.folders().values()
        }
        return sorted(committed.difference(self._live_folders()))

    def _live_folders(self, version: int | None = None) -> list[str]:
        base_version = self.snapshots.last_batch(version)
        return [
            *self.snapshots.folders(base_version - 1, base_version).values(),
            *self._parts_since(base_version, version),
        ]

    def _parts_since(self, base_version: int, version: int | None) -> list[str]:
        """Return the directories with the changes since a snapshot: the latest digest and the batches after it."""
        compacted_version = max(base_version, self.digests.last_batch(version))
        digest_dirs = self.digests.folders(
            max(base_version, compacted_version - 1), compacted_version
        )
        return [
            *digest_dirs.values(),
            *self.changes.folders(compacted_version, version).values(),
        ]

    def _compact_if_due(self, version: int) -> None:
        base_version = self.snapshots.last_batch(version)
        change_dirs = self._parts_since(base_version, version)
        if len(change_dirs) <= self.compact_every:
            return
        if 4 * self._size(change_dirs) >= self._size(
            self.snapshots.folders(base_version - 1, base_version).values()
        ):
            self.replace(version, self.read(version))
        else:
            self.digests.write(
                version,
                last_per_key(
                    self.changes.read_folders(change_dirs), self.keys, ["batch"]
                ),
            )

    def _size(self, folders: Iterable[str]) -> int:
        return sum(get_total_size(self.changes.spark, folder) for folder in folders)
