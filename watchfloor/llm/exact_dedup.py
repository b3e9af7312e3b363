"""Exact deduplication in Spark SQL using content-defined chunking.

Chunk boundaries depend on content, so a passage splits into the same chunks regardless of its position. Chunks are
deduplicated by comparing their bytes, which is the only time text is shuffled. Each distinct chunk gets a short
identifier that is verified to be collision-free. A document is then represented by its *recipe*, the ordered list of
its chunk identifiers, and two texts are equal if and only if their recipes are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    col,
    count,
    explode_outer,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from watchfloor.llm.frames import (
    let,
    pack_row,
    save_step,
    unpack_row,
    text_or_empty,
    with_group_aggregates,
)

# A segment ends at a line or sentence boundary, or after 1,024 characters. About 1 in 16, chosen by hash, ends a chunk.
_SEGMENT_PATTERN = r"[^\n.!?]{1,1023}[\n.!?]?|[\n.!?]"
_SEGMENTS_PER_CHUNK = 16
_MAX_SEGMENTS_PER_CHUNK = 256

_DIGEST_BYTES = 32
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def find_exact_duplicates(
    docs: DataFrame, keep_text: bool = False, identifier_bytes: int = 8
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` among rows with identical text), ``group_size`` and ``kept``.

    Null text is treated as empty. Exactly one row per group is ``kept``, even among fully identical rows, and null
    ids rank lowest. ``text`` is omitted from the result unless ``keep_text`` is set, which shuffles the text a
    second time. Chunk identifiers are widened beyond ``identifier_bytes`` if they would otherwise collide.
    """
    width = _find_collision_free_width(docs, identifier_bytes)
    chunk_ids = transform(
        split_into_chunks(text_or_empty()),
        lambda chunk: substring(_digest(chunk), 1, width),
    )
    dropped_columns = [] if keep_text else ["text"]
    # Tie-breaker for identical rows. The id is nondeterministic, but stable once materialized.
    row_id = monotonically_increasing_id().alias("serial")
    rows = save_step(
        docs.select(
            pack_row(docs, dropped_columns), "doc_id", chunk_ids.alias("recipe"), row_id
        )
    )
    grouped = with_group_aggregates(
        rows,
        "recipe",
        "serial",
        keeper=F.max(struct("doc_id", "serial")),
        group_size=count("*"),
    )
    return grouped.select(
        *unpack_row(docs, [*dropped_columns, *_RESULT_COLUMNS]),
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.serial") == col("serial")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with their original columns."""
    flagged = find_exact_duplicates(
        docs.select("doc_id", "text", pack_row(docs, ["text"])), keep_text=True
    )
    return flagged.filter("kept").select(*unpack_row(docs, beside=["text"]))


def split_into_chunks(text: Column) -> Column:
    """Split text into content-defined chunks of at most 262,144 characters that concatenate back to the original."""

    def build_chunks(segments: Column) -> Column:
        def get_chunk_end(segment: Column, index: Column) -> Column:
            return when(
                (xxhash64(segment) % _SEGMENTS_PER_CHUNK == 0)
                | (index + 1 == size(segments)),
                index + 1,
            )

        def split_range(start: Column, end: Column) -> Column:
            def concat_segments(offset: Column) -> Column:
                return array_join(
                    F.slice(
                        segments,
                        offset + 1,
                        least(end - offset, lit(_MAX_SEGMENTS_PER_CHUNK)),
                    ),
                    "",
                )

            return transform(
                sequence(start, end - 1, lit(_MAX_SEGMENTS_PER_CHUNK)), concat_segments
            )

        def split_at_boundaries(ends: Column) -> Column:
            return flatten(
                zip_with(
                    F.slice(array_prepend(ends, 0), 1, size(ends)), ends, split_range
                )
            )

        return let(
            array_compact(transform(segments, get_chunk_end)), split_at_boundaries
        )

    return let(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), build_chunks)


def _digest(chunk: Column) -> Column:
    return unhex(sha2(chunk, 256))


def _find_collision_free_width(docs: DataFrame, width: int) -> int:
    """Return a digest prefix length, at least ``width`` bytes, that uniquely identifies every distinct chunk."""
    distinct_chunks = docs.select(
        explode_outer(split_into_chunks(text_or_empty())).alias("chunk")
    ).distinct()
    digests = save_step(distinct_chunks.select(_digest(col("chunk")).alias("digest")))
    while (
        not digests.groupBy(substring("digest", 1, width))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if width >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        width += 4
    return width
