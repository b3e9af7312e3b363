"""Partition a corpus into blocks of bounded size and count fingerprints across all blocks.

Text is shuffled once. Later passes reuse that shuffle, so blocks exchange only small messages.
Duplicate texts are co-located in one block and processed once, unless there are too many to fit.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from watchfloor.llm.frames import pack_row, save_step, shuffle_partitions, text_or_empty
from watchfloor.llm.words import (
    as_bytes,
    changes,
    factorize_values,
    lengths_to_offsets,
    run_starts_and_lengths,
    unique_counts,
)
from watchfloor.operators.frames import broadcast_if_small

# A task needs about 20x the block size in memory. Larger blocks send fewer, larger messages.
BLOCK_BYTES = 6 * 2**20

# Maximum fan-out when a block sends its counts. With more blocks than this, counts are routed through relays.
MOST_RECEIVERS = 256

_ROW_OVERHEAD_BYTES = 256
_MAX_DOC_ID = 2**63 - 1


class Block:
    """The rows of one block and their distinct texts. A null ``doc_id`` is treated as the maximum id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        distinct_texts, self.text_of_row = factorize_values(
            as_bytes(rows["text"].combine_chunks())
        )
        self.texts: list[bytes] = distinct_texts.to_pylist()
        sort_order = np.lexsort((self.ids, self.text_of_row))
        self.first_rows = sort_order[changes(self.text_of_row[sort_order])]
        self.first_ids = self.ids[self.first_rows]


class FingerprintedBlock(Protocol):
    """A parsed block that exposes unsigned 64-bit fingerprints."""

    fingerprints: np.ndarray


class BlockedCorpus:
    """Documents partitioned into blocks. ``rows`` has ``block``, ``doc_id``, ``text`` and ``row`` (all non-text columns)."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        rows = docs.select(
            col("doc_id").cast("long"), "text", pack_row(docs, without=["text"])
        )
        rows = rows.withColumn("content", xxhash64(text_or_empty()))
        size_bytes = F.sum(
            octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES
        )
        doc_stats = rows.groupBy("content", "doc_id").agg(
            size_bytes.alias("weight"), count("*").alias("copies")
        )
        totals = [F.sum(name).alias(name) for name in ("weight", "copies")]
        content_stats = save_step(
            doc_stats.groupBy("content").agg(
                *totals, (F.max("copies") > 1).alias("repeats_ids")
            )
        )
        total_bytes = content_stats.agg(F.sum("weight")).first()[0] or 1
        self._tasks = shuffle_partitions(docs)
        self.count = self._tasks * math.ceil(total_bytes / block_bytes / self._tasks)

        num_salts = least(
            ceil(col("weight") * (4 * self.count / total_bytes)), "copies"
        )
        salted = _salt_skewed_texts(
            rows,
            content_stats.select(
                "content", "repeats_ids", num_salts.alias("salts")
            ).filter("salts > 1"),
        )
        block = pmod(xxhash64("content", "salt"), lit(self.count)).cast("int")
        self.rows = self._deal(
            salted.select(block.alias("block"), "doc_id", "text", "row"), "block"
        )

    def visit(
        self,
        messages: DataFrame,
        work: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the corpus with ``messages`` on ``block`` and call ``work`` with each block and its messages."""
        cogrouped = self.rows.groupBy("block").cogroup(
            self._deal(messages, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, block_messages: work(Block(rows), block_messages), schema
        )

    def visit_with_frequencies(
        self,
        read: Callable[[Block], FingerprintedBlock],
        work: Callable[[FingerprintedBlock, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``work`` with each block's ``read`` result and the corpus-wide frequency of each of its fingerprints.

        A frequency is ``floor(log2(count))``, so 0 means that the fingerprint is unique.
        Fingerprints are truncated to four bytes within their bucket, and the rare collisions are counted together:
        a frequency is never underestimated, and it is the same wherever the fingerprint occurs. Counts are
        pre-aggregated, so each block reports a fingerprint only once.

        Counts are routed to their bucket in hops, each resolving one digit of the bucket id. Using the fewest hops
        ``MOST_RECEIVERS`` allows keeps messages large and their number roughly proportional to the block count.
        """
        hops = next(
            hops for hops in itertools.count(1) if MOST_RECEIVERS**hops >= self.count
        )
        base = next(base for base in itertools.count(1) if base**hops >= self.count)
        buckets = base**hops

        def report_counts(rows: pa.Table) -> pa.Table:
            block = Block(rows)
            return _build_count_reports(
                block.number,
                *unique_counts(_to_bucketed_keys(read(block).fingerprints, buckets)),
                buckets // base,
            )

        def compute_replies(reports: DataFrame, stride: int) -> DataFrame:
            grouped_reports = self._deal(reports, "bucket").groupBy("bucket")
            if stride == 1:
                return grouped_reports.applyInArrow(
                    _reply_with_frequencies, _REPLY_SCHEMA
                )
            relayed = grouped_reports.applyInArrow(
                lambda group: _relay_reports(group, stride // base),
                _report_schema(stride // base),
            )
            grouped_replies = self._deal(
                compute_replies(relayed, stride // base), "block"
            ).groupBy("block")
            return grouped_reports.cogroup(grouped_replies).applyInArrow(
                _relay_replies, _REPLY_SCHEMA
            )

        reports = self.rows.groupBy("block").applyInArrow(
            report_counts, _report_schema(buckets // base)
        )
        return self.visit(
            compute_replies(reports, buckets // base),
            partial(_apply_with_frequencies, read, work, buckets),
            schema,
        )

    def schema_with(self, columns: list[str], extra_ddl: str) -> StructType:
        """Return the schema of the selected ``columns``, followed by the fields declared in ``extra_ddl``."""
        return StructType(
            [*self.rows.select(*columns).schema, *StructType.fromDDL(extra_ddl)]
        )

    def _deal(self, rows: DataFrame, column: str) -> DataFrame:
        """Repartition by ``column`` so that each task gets the same number of blocks, processed one at a time."""
        return rows.repartitionById(self._tasks, column)


def _salt_skewed_texts(rows: DataFrame, skewed_texts: DataFrame) -> DataFrame:
    """Add a ``salt``, hashed from ``doc_id``, that splits each skewed text's duplicates into quarter-block groups.

    Duplicate or null ids can't spread the rows, so those rows are salted by a generated id instead. They are then
    materialized so that a retried task assigns each row to the same block.
    """

    def compute_salt(row_id: Column) -> Column:
        return pmod(xxhash64(row_id), col("salts"))

    joined = rows.join(broadcast_if_small(skewed_texts), "content", "left")
    salted_by_doc_id = joined.withColumn("salt", compute_salt(col("doc_id")))
    if skewed_texts.filter("repeats_ids").isEmpty():
        return salted_by_doc_id
    salted_by_row_id = joined.filter("repeats_ids").withColumn(
        "salt", compute_salt(monotonically_increasing_id())
    )
    return salted_by_doc_id.filter("repeats_ids IS NOT TRUE").unionByName(
        save_step(salted_by_row_id)
    )


_REPLY_SCHEMA = "block int, bucket int, frequencies array<tinyint>"


def _to_bucketed_keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each fingerprint with its bucket id."""
    shift = np.uint64(32)
    bucket = (fingerprints >> shift) * np.uint64(buckets) >> shift
    return bucket << shift | fingerprints & np.uint64(2**32 - 1)


def _report_schema(stride: int) -> str:
    return f"block int, bucket int, keys array<{'long' if stride > 1 else 'int'}>, counts array<smallint>"


def _build_count_reports(
    sender: int, slots: np.ndarray, counts: np.ndarray, stride: int
) -> pa.Table:
    """Group the sorted keys in ``slots`` into one message per ``stride`` buckets. Relays receive full 64-bit keys."""
    receivers = (slots >> np.uint64(32)).astype(
        np.int32
    ) // stride * stride + sender % stride
    starts, lengths = run_starts_and_lengths(changes(receivers))
    return pa.table(
        {
            "block": np.full(len(starts), sender, np.int32),
            "bucket": receivers[starts],
            "keys": lists(slots.astype(np.int64 if stride > 1 else np.int32), lengths),
            "counts": lists(
                np.minimum(counts, np.iinfo(np.int16).max).astype(np.int16), lengths
            ),
        }
    )


def _relay_reports(reports: pa.Table, stride: int) -> pa.Table:
    slots, key_indices = np.unique(
        _flatten_column(reports, "keys").to_numpy(), return_inverse=True
    )
    counts = np.bincount(key_indices, _flatten_column(reports, "counts").to_numpy())
    return _build_count_reports(
        reports["bucket"][0].as_py(), slots.view(np.uint64), counts, stride
    )


def _reply_with_frequencies(reports: pa.Table) -> pa.Table:
    _, key_indices = factorize_values(_flatten_column(reports, "keys"))
    frequencies = np.log2(
        np.bincount(key_indices, _flatten_column(reports, "counts").to_numpy())
    ).astype(np.int8)
    return _build_replies(reports, frequencies[key_indices])


def _relay_replies(reports: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_replies(
        reports,
        _lookup_frequencies(_flatten_column(reports, "keys").to_numpy(), replies),
    )


def _build_replies(reports: pa.Table, frequencies: np.ndarray) -> pa.Table:
    replies = lists(frequencies, pc.list_value_length(reports["keys"]).to_numpy())
    return reports.select(["block", "bucket"]).append_column("frequencies", replies)


def _apply_with_frequencies(
    read: Callable, work: Callable, buckets: int, block: Block, replies: pa.Table
) -> pa.Table:
    parsed_block = read(block)
    return work(
        parsed_block,
        _lookup_frequencies(
            _to_bucketed_keys(parsed_block.fingerprints, buckets), replies
        ),
    )


def _lookup_frequencies(slots: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return each key's frequency. Replies omit keys because, in bucket order, they align with the sorted reported keys."""
    _, key_indices = np.unique(slots, return_inverse=True)
    return _flatten_column(replies.sort_by("bucket"), "frequencies").to_numpy()[
        key_indices
    ]


def _flatten_column(messages: pa.Table, name: str) -> pa.Array:
    return messages[name].combine_chunks().flatten()


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def with_columns(rows: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values))
    return rows
