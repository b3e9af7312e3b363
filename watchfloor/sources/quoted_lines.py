"""Detection of multiline record boundaries and unclosed quotes in CSV files.

A sequential parser would need backtracking: a malformed record consumes only its first line, and its remaining lines
are parsed again. Two properties allow this to be computed with window functions over blocks of lines instead.

* A field left open at the end of a line starts at the same quote, whatever the parser state at the start of the line.
  All records open at a given position therefore share an outcome (``fate``): the next line that ends or rejects them.
* Once outcomes are known, each line preserves the in-record state, toggles it, or resets it to a fixed value.
  The state at any line follows from the last reset and the number of toggles since.

Only a few numbers per line are shuffled, without the text, and only one row per block is combined across a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from watchfloor.functions.csv_text import (
    OVERSIZED_FIELD,
    UNCLOSED_QUOTE,
    before_closing_quote,
    as_quoted_continuation,
    first_parse_error,
    unclosed_quote_content,
    quoted_length,
)
from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import with_preceding_max, running_sums, with_lag
from watchfloor.sources.workspace import materialize

# Quotes are traced in blocks of 2 ** 16 lines, each processed by a single task.
_BLOCK_BITS = 16

_FILE_KEY = ["file_no"]


def trace_open_quotes(lines: DataFrame, ends: DataFrame, max_field: int) -> DataFrame:
    """Return ``file_no``, ``line_no``, ``line_count`` and ``fault`` for records whose first line leaves a quote open.

    ``lines`` has ``file_no``, ``line_no`` and ``text``, and is scanned once. It must include every line that can leave
    a quote open, followed by more than ``max_field`` lines or the rest of the file. ``ends`` has each ``file_no``
    with the ``line_no`` immediately after the last of those lines.
    """
    line_no, stays_open, toggle, outcome = map(
        col, ("line_no", "stays_open", "flip", "fate")
    )
    resolved = materialize(
        _resolve_open_records(_find_quote_boundaries(lines, ends, max_field), max_field)
    )
    opens_valid_record = col("opens") & outcome["fault"].isNull()
    reset = when(
        opens_valid_record == stays_open,
        2 * line_no + (opens_valid_record.cast("int") + col("flips")) % 2,
    )
    with_last_reset = with_preceding_max(
        resolved, "settled", reset, _FILE_KEY, line_no, _block()
    )
    is_record_start = (coalesce("settled", lit(0)) + col("flips") - toggle) % 2 == 0
    line_count = when(
        outcome["fault"].isNull(), outcome["line_no"] - line_no + 1
    ).otherwise(1)
    record_starts = with_last_reset.filter(col("opens") & is_record_start)
    return record_starts.select(
        *_FILE_KEY, "line_no", line_count.alias("line_count"), "fate.fault"
    )


def _find_quote_boundaries(
    lines: DataFrame, ends: DataFrame, max_field: int
) -> DataFrame:
    """Return the lines that would close an open quoted field, plus an end-of-file sentinel for each file.

    ``closed`` is the cumulative code point offset where that field ends, and ``opened`` is the offset where a field
    left open by the line starts. ``fault`` is the parse error, if any, when the line is read as a continuation.
    """
    text, parse_error, opens_quote, stays_open = map(
        col, ("text", "fault", "opens", "stays_open")
    )
    continuation = as_quoted_continuation(text)
    head = before_closing_quote(text)
    classified = lines.select(
        *_FILE_KEY,
        "line_no",
        "text",
        first_parse_error(text, max_field).eqNullSafe(UNCLOSED_QUOTE).alias("opens"),
        when(text.contains('"'), first_parse_error(continuation, max_field)).alias(
            "fault"
        ),
    ).withColumn("stays_open", parse_error.eqNullSafe(UNCLOSED_QUOTE))
    line_stats = classified.withColumns(
        {
            "length": quoted_length(text) + 1,
            "head": when(text.contains('"') & (head != text), quoted_length(head)),
            "tail": quoted_length(
                unclosed_quote_content(
                    when(opens_quote, text).when(stays_open, continuation)
                )
            )
            + 1,
            "flip": (opens_quote & ~stays_open).cast("int"),
        }
    )
    sentinel = {
        "opens": False,
        "stays_open": False,
        "fault": UNCLOSED_QUOTE,
        "length": 0,
        "head": 0,
        "flip": 0,
    }
    ends = ends.withColumns({name: lit(value) for name, value in sentinel.items()})
    collapsed = materialize(
        _collapse_unquoted_lines(stack([line_stats.drop("text"), ends]))
    )
    cumulative = running_sums(
        collapsed,
        _FILE_KEY,
        ["line_no"],
        _block(),
        upto=col("stretch"),
        flips=col("flip"),
    )
    offsets = {"closed": expr("upto - length + head"), "opened": expr("upto - tail")}
    boundaries = cumulative.filter(col("head").isNotNull()).withColumns(offsets)
    return boundaries.select(
        *_FILE_KEY, "line_no", "opens", "stays_open", "fault", "flip", "flips", *offsets
    )


def _collapse_unquoted_lines(line_stats: DataFrame) -> DataFrame:
    """Keep lines with a ``head`` and each block's last line, adding dropped lines' lengths to the next ``stretch``."""
    block_window = Window.partitionBy(*_FILE_KEY, "block").orderBy("line_no")
    cumulative = line_stats.withColumn("block", _block()).withColumns(
        {
            "so_far": F.sum("length").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last": lead("line_no").over(block_window).isNull(),
        }
    )
    boundaries = cumulative.filter(col("head").isNotNull() | col("is_last"))
    segment_length = col("so_far") - lag("so_far", default=0).over(block_window)
    return boundaries.withColumn("stretch", segment_length).drop(
        "block", "so_far", "is_last"
    )


def _resolve_open_records(boundaries: DataFrame, max_field: int) -> DataFrame:
    """Add the outcome (``fate``) of a record left open by each line: the line that terminates it and any parse error."""
    line_no = col("line_no")
    lagged = materialize(
        with_lag(
            boundaries, "field_start", col("opened"), _FILE_KEY, ["line_no"], _block()
        )
    )
    is_oversized = col("closed") - col("field_start") > max_field
    parse_error = (
        when(is_oversized, OVERSIZED_FIELD).otherwise(col("fault")).alias("fault")
    )
    outcome = when(
        is_oversized | ~col("stays_open"),
        struct((-line_no).alias("nearness"), line_no, parse_error),
    )
    return with_preceding_max(lagged, "fate", outcome, _FILE_KEY, -line_no, -_block())


def _block() -> Column:
    return shiftright("line_no", _BLOCK_BITS)
