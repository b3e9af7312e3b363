"""Line-level deduplication of boilerplate such as menus, notices and footers, using only Spark SQL.

Documents are processed in batches. Each batch's distinct line hashes are merge-anti-joined against the sorted runs of
all earlier batches. The unmatched hashes become the batch's own run, each stored with the document that retains the
line (``keeper``). Every occurrence in another document is logged as a duplicate. Duplicates are removed once the line
appears in enough documents.

To handle skew, even a line found in a third of all documents is one entry in one run, and its duplicates are counted
with salting. Text is shuffled only once, to join it with the line numbers to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from watchfloor.llm.frames import (
    let,
    pack_row,
    save_step,
    unpack_row,
    text_or_empty,
    with_group_aggregates,
)
from watchfloor.llm.sorted_runs import SortedRuns
from watchfloor.operators.frames import no_broadcast
from watchfloor.sources.versioned import BatchLog
from watchfloor.sources.workspace import create_scratch_dir

_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# At this hash length, the probability of any collision among 10 ** 13 lines is below 10 ** -12.
_HASH_BYTES = 16

_MIN_DOC_ID = -(2**63)
_RESULT_COLUMNS = ("n_lines", "n_dropped", "dropped_lines", "kept_text")


class LineIndex:
    """An incremental index of line hashes stored under ``path``. Reopening the same path resumes from its saved state.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and are
    ignored if they are then shorter than ``min_length`` code points. Rows with the same ``doc_id`` form one document
    and must arrive in the same batch; null counts as an id and sorts first. Each line is retained by the document
    with the largest id among those containing it in the first batch where it appears.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 40,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        self._min_length = min_length
        self._runs = SortedRuns(spark, f"{path}/runs", fan_in, buckets)
        self._repeats = BatchLog(
            spark,
            f"{path}/repeats",
            "hash binary, holder bigint, content bigint, line int",
        )

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self._repeats.last_batch() + 1

    def add(self, batch_id: int, docs: DataFrame) -> None:
        """Index the next batch, numbered from 0. Committed batches are skipped, so retries are idempotent."""
        if batch_id > self.batches:
            raise ValueError(
                f"batch {self.batches} must be added before batch {batch_id}"
            )
        if batch_id == self.batches:
            self._add_lines(self._lines(docs))

    def add_by_falling_id(self, docs: DataFrame, num_batches: int) -> None:
        """Index a corpus in roughly equal batches by descending id, scanning its text only once."""
        lines = self._lines(docs)
        quantiles = [i / num_batches for i in range(num_batches)]
        lower_bounds = sorted(
            set(lines.agg(percentile_approx("holder", quantiles)).first()[0] or [])
        )
        for lower_bound in reversed([_MIN_DOC_ID, *lower_bounds[1:]]):
            self._add_lines(lines.filter(col("holder") >= lower_bound))
            lines = lines.filter(col("holder") < lower_bound)

    def remove_repeats(self, docs: DataFrame, min_documents: int = 5) -> DataFrame:
        """Drop lines found in at least ``min_documents`` documents across all batches, except from the retaining one.

        Adds ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based) and ``kept_text`` (the remaining lines).
        A null or empty text counts as one empty line and is returned as is. Rows never indexed keep all their lines.
        """
        counts_df = with_group_aggregates(
            self._repeats.read(), "hash", "holder", others=count_distinct("holder")
        )
        duplicates_by_doc = counts_df.filter(
            col("others") + 1 >= min_documents
        ).groupBy("holder", "content")
        removals_df = save_step(
            duplicates_by_doc.agg(sort_array(collect_set("line")).alias("lost"))
        )
        keyed_df = docs.select(
            *_document_key_columns(), "text", pack_row(docs, without=["text"])
        )
        text = col("text")
        dropped_lines = coalesce("lost", array())

        def join_remaining_lines(lines: Column) -> Column:
            indices = array_except(sequence(lit(0), size(lines) - 1), dropped_lines)
            return array_join(transform(indices, lambda i: lines[i]), "\n")

        result_exprs = (
            size(split(text_or_empty(), "\n")).cast("long"),
            size(dropped_lines).cast("long"),
            dropped_lines,
            when(
                size(dropped_lines) > 0, let(split(text, "\n"), join_remaining_lines)
            ).otherwise(text),
        )
        cleaned_df = keyed_df.join(
            no_broadcast(removals_df), ["holder", "content"], "left"
        ).withColumns(dict(zip(_RESULT_COLUMNS, result_exprs)))
        return cleaned_df.select(
            *unpack_row(docs, without=_RESULT_COLUMNS, beside=["text"]),
            *_RESULT_COLUMNS,
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``hash``, document key and ``line`` number of each line that meets the minimum length."""
        lines = docs.select(*_document_key_columns(), "text").select(
            "*", posexplode_outer(split("text", "\n"))
        )
        stripped = btrim("col", lit(_WHITESPACE))
        digest = unhex(
            sha2(translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), 256)
        )
        columns = (
            substring(digest, 1, _HASH_BYTES).alias("hash"),
            "holder",
            "content",
            col("pos").alias("line"),
        )
        return save_step(
            lines.filter(length(stripped) >= self._min_length).select(*columns)
        )

    def _add_lines(self, lines: DataFrame) -> None:
        """Index the lines as the next batch. The duplicates are written last, and that write commits the batch."""
        batch_id = self.batches
        new_hashes = self._runs.add(
            batch_id, lines.groupBy("hash").agg(F.max("holder").alias("keeper"))
        )
        self._repeats.write(
            batch_id,
            lines.join(
                no_broadcast(new_hashes.toDF("hash", "holder")),
                ["hash", "holder"],
                "left_anti",
            ),
        )


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove lines shared by at least ``min_documents`` documents from all but the one with the largest ``doc_id``.

    That document retains all its occurrences. ``batches`` does not affect the result. See ``LineIndex`` for how lines
    and documents are matched, and ``LineIndex.remove_repeats`` for the added columns.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = docs.sparkSession
    index = LineIndex(
        spark, create_scratch_dir(spark, "line-index"), min_length, fan_in=2
    )
    index.add_by_falling_id(docs, batches)
    return index.remove_repeats(docs, min_documents)


def _document_key_columns() -> list[Column]:
    """Return the join key: the document id and a content hash that distinguishes texts with the same id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID))
    return [doc_id.alias("holder"), xxhash64(text_or_empty()).alias("content")]
