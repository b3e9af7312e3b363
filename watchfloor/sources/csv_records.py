"""Parallel reader for large CSV files that numbers records and accounts for every line.

Spark's CSV reader can split a file or support line breaks inside quotes, but not both, and in multiline mode an
unmatched quote consumes the rest of the file. This reader scans the files once, in parallel, as lines of text. Each
line is parsed as a standalone record and materialized once, which is enough for nearly all lines. Only splits that an
open quoted field can reach are passed to :mod:`watchfloor.sources.quoted_lines`, and only merged lines are reparsed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from watchfloor.functions.csv_text import (
    MAX_FIELD_LENGTH,
    UNCLOSED_QUOTE,
    can_end_in_quotes,
    first_parse_error,
    split_fields,
    unquote,
    strip_carriage_return,
)
from watchfloor.functions.numbers import total
from watchfloor.operators.frames import (
    BROADCAST_ROWS,
    broadcast_if_small,
    observed,
    stack,
)
from watchfloor.operators.restriction import SemiJoinFilter
from watchfloor.sources.files import decode_path, list_hidden_data_files
from watchfloor.sources.quoted_lines import trace_open_quotes
from watchfloor.sources.tables import SchemaMismatchError
from watchfloor.sources.workspace import materialize, materialize_as_table

_SPLIT_KEY = ["uri", "start"]
_LINE_KEY = ["file_no", "line_no"]
_MAX_PREVIEW_LENGTH = 200
_MAX_REPORTED_FILES = 10

# Lines are range-joined to their records within buckets of 2 ** 6 lines.
_BUCKET_BITS = 6


class RejectedRecord(PySparkValueError):
    """Raised when a strict read encounters a rejected record."""


@dataclass(frozen=True)
class CsvRecords:
    """All non-header records in ``rows``, with the ``accepted`` and ``rejected`` counts.

    Each record has its ``file``, a ``file_no`` that increases in path order, its 1-based starting ``line_no`` and
    its ``line_count``. The fields follow, null where empty or missing. Rejected records have a ``reason``. If the
    reason is a CSV parse error, the record has its single raw line in ``text`` and no fields.

    Records are partitioned by ``reason``, so rejected records can be read without scanning the accepted ones.
    """

    rows: DataFrame
    accepted: int
    rejected: int

    def stop_if_rejected(self, preview_col: Column | str = "text") -> None:
        """Raise on the first rejected record, reporting its file, line and truncated ``preview_col`` value."""
        if self.rejected:
            first_rejected = (
                self.rows.filter(col("reason").isNotNull()).orderBy(*_LINE_KEY).limit(1)
            )
            file, line, reason, value = first_rejected.select(
                "file", "line_no", "reason", preview_col
            ).first()
            raise RejectedRecord(
                f"{file}, line {line}: {reason}: '{(value or '')[:_MAX_PREVIEW_LENGTH]}'"
            )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    check: Callable[[DataFrame], DataFrame] | None = None,
    max_field: int = MAX_FIELD_LENGTH,
) -> CsvRecords:
    """Read a CSV file or a directory of CSV files. ``columns`` maps header names to output column names.

    Records end in LF or CRLF, and empty lines are skipped. A record is rejected at its first error, as reported by
    :func:`~watchfloor.functions.csv_text.first_parse_error`. It then consumes only its first line, and parsing resumes
    on the next. ``check`` may add typed columns and its own ``reason``; it runs in the same single pass over the files.

    All files must start with the same single-line header. Hidden data files, which Spark would skip, fail the read.
    """
    if hidden := list_hidden_data_files(spark, path):
        raise OSError(
            f"Spark skips names that begin with '_' or '.'; rename {', '.join(hidden[:_MAX_REPORTED_FILES])}"
        )
    split_cols = col("_metadata.file_path").alias("uri"), col(
        "_metadata.file_block_start"
    ).alias("start")
    raw_lines = spark.read.text(path, lineSep="\n").select(
        *split_cols, col("value").alias("text")
    )
    codec = _RecordCodec(
        _sample_header(raw_lines, path, columns, max_field), columns, check, max_field
    )

    parsed, observation = observed(
        codec.parse(raw_lines.withColumn("place", monotonically_increasing_id())),
        **_record_count_aggs(),
        opens_quotes=bool_or(col("reason") == UNCLOSED_QUOTE),
        accepts_header=bool_or(col("is_header") & col("reason").isNull()),
    )
    lines = materialize_as_table(parsed, partition_by="reason")
    metrics = observation.get
    splits, split_count, header_count = _compute_split_metadata(
        lines, path, max_field, metrics["opens_quotes"]
    )
    count = metrics["count"] - header_count
    accepted = metrics["accepted"] - header_count * metrics["accepts_header"]
    if metrics["opens_quotes"]:
        records, count_deltas = _merge_multiline_records(
            lines, splits, split_count, codec
        )
        count = count + count_deltas["count"]
        accepted = accepted + count_deltas["accepted"]
    else:
        records = _add_line_numbers(lines, broadcast_if_small(splits, split_count))
    data_rows = records.filter(
        ~col("is_blank") & expr("(place = header_place) IS NOT TRUE")
    )
    return CsvRecords(
        data_rows.select("file", *_LINE_KEY, "line_count", *codec.results(lines)),
        accepted,
        count - accepted,
    )


class _RecordCodec:
    """Parses a record's ``text`` into one column per header field, and reconstructs the text from those columns."""

    def __init__(
        self,
        header: list[str],
        columns: Mapping[str, str],
        check: Callable | None,
        max_field: int,
    ):
        self._header = header
        self._wanted = list(columns.values())
        self._check = check
        self.max_field = max_field
        self._names = [
            (
                columns[name]
                if name in columns and name not in header[index + 1 :]
                else f"unused_{index}"
            )
            for index, name in enumerate(header)
        ]

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse records into columns, keeping ``text`` only where it cannot be reconstructed from the fields."""
        text, parse_error, fields = map(col, ("text", "_fault", "_fields"))
        field_cols = {}
        for index, name in enumerate(self._names):
            field = get(fields, index)
            field_cols[name] = when(~field.isin("", '""'), unquote(field))
        parsed = (
            records.withColumn("_fault", first_parse_error(text, self.max_field))
            .withColumn(
                "_fields",
                when(parse_error.isNull(), split_fields(strip_carriage_return(text))),
            )
            .withColumns(field_cols)
        )
        is_header = is_complete = array_size(fields).eqNullSafe(len(self._names))
        for name, header_name in zip(self._names, self._header):
            is_header &= col(name).eqNullSafe(header_name or None)
        metadata_cols = {
            "reason": coalesce(parse_error, "reason") if self._check else parse_error,
            "is_header": is_header,
            "is_blank": _is_blank(),
            "has_return": text.endswith("\r"),
            "text": when(~is_complete | text.contains('"'), text),
        }
        return (
            (self._check(parsed) if self._check else parsed)
            .withColumns(metadata_cols)
            .drop("_fault", "_fields")
        )

    def text(self) -> Column:
        joined_fields = concat_ws(
            ",", *(coalesce(name, lit("")) for name in self._names)
        )
        return coalesce(
            "text", concat(joined_fields, when(col("has_return"), "\r").otherwise(""))
        )

    def results(self, parsed: DataFrame) -> list[Column | str]:
        parser_cols = {
            *_SPLIT_KEY,
            *self._names,
            "place",
            "text",
            "reason",
            "is_header",
            "is_blank",
            "has_return",
        }
        check_cols = [name for name in parsed.columns if name not in parser_cols]
        is_malformed = (
            col("reason").isNotNull()
            & first_parse_error(col("text"), self.max_field).isNotNull()
        )
        return [
            *self._wanted,
            *check_cols,
            "reason",
            when(is_malformed, col("text")).alias("text"),
        ]


def _sample_header(
    raw_lines: DataFrame, path: str, columns: Mapping[str, str], max_field: int
) -> list[str]:
    """Validate and return the header of whichever file Spark reads first."""
    line = strip_carriage_return(col("text"))
    candidates = raw_lines.filter((col("start") == 0) & ~_is_blank())
    header_row = candidates.select(
        transform(split_fields(line), unquote), first_parse_error(line, max_field)
    ).first()
    names, parse_error = header_row or ([], None)
    if parse_error:
        raise SchemaMismatchError(f"{path}: the header has a fault: {parse_error}")
    if missing := [name for name in columns if name not in names]:
        raise SchemaMismatchError(f"{path}: the header lacks {', '.join(missing)}")
    return names


def _compute_split_metadata(
    lines: DataFrame, path: str, max_field: int, opens_quotes: bool
) -> tuple[DataFrame, int, int]:
    """Return one row per input split, plus the split and header counts. Only aggregates are sent to the driver.

    A line's number within its file is its ``place`` plus the split's ``shift``. ``next_line`` is the number of the
    first line after the split.
    """
    position = col("place")
    file_window = _cumulative_file_window()
    may_open_quote = can_end_in_quotes(col("text")) if opens_quotes else lit(False)
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        F.min(position).alias("first_place"),
        F.count("*").alias("lines"),
        F.min(when(~col("is_blank"), position)).alias("first_filled"),
        F.min(when(col("is_header"), position)).alias("first_header"),
        F.max(when(may_open_quote, position)).alias("last_open"),
    )
    sorted_splits = split_stats.repartitionByRange("uri").sortWithinPartitions(
        *_SPLIT_KEY
    )
    metadata = sorted_splits.withColumn(
        "file_no", monotonically_increasing_id()
    ).withColumns(
        {
            "file": decode_path("uri"),
            "file_no": F.min("file_no").over(file_window),
            "shift": F.sum("lines").over(file_window)
            - col("lines")
            - col("first_place")
            + 1,
            "next_line": F.sum("lines").over(file_window) + 1,
            "header_place": when(
                F.count("first_filled").over(file_window) == 1, col("first_filled")
            ),
        }
    )
    has_header_mismatch = col("header_place").isNotNull() & ~col(
        "header_place"
    ).eqNullSafe(col("first_header"))
    invalid_file = F.min(when(has_header_mismatch, col("file")))
    metadata = _flag_reachable_splits(metadata, max_field)
    metadata, observation = observed(
        metadata,
        splits=F.count("*"),
        headers=F.count("header_place"),
        odd_file=invalid_file,
    )
    splits = materialize(
        metadata.select(
            *_SPLIT_KEY,
            "file",
            "file_no",
            "shift",
            "next_line",
            "header_place",
            "reached",
        )
    )
    metrics = observation.get
    if metrics["odd_file"]:
        raise SchemaMismatchError(
            f"{path}: the files have different headers, such as {metrics['odd_file']}"
        )
    return splits, metrics["splits"], metrics["headers"]


def _add_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    line_cols = {
        "line_no": col("place") + col("shift"),
        "line_count": lit(1).cast("long"),
    }
    return lines.join(splits, _SPLIT_KEY).withColumns(line_cols)


def _merge_multiline_records(
    lines: DataFrame, splits: DataFrame, split_count: int, codec: _RecordCodec
) -> tuple[DataFrame, dict[str, int]]:
    """Merge or reject records that leave a quote open. Return all records and the resulting count deltas."""
    reachable, unreachable = (
        broadcast_if_small(splits.filter(cond), split_count)
        for cond in ("reached", "NOT reached")
    )
    reconstructed = lines.select(
        *_SPLIT_KEY, "place", codec.text().alias("text"), "is_blank", "reason"
    )
    candidates = _add_line_numbers(
        SemiJoinFilter(splits.filter("reached").select(*_SPLIT_KEY))(reconstructed),
        reachable,
    )
    candidate_lines = candidates.select(
        "file", *_LINE_KEY, "text", "is_blank", "reason"
    )
    ends = (
        splits.filter("reached")
        .groupBy("file_no")
        .agg(F.max("next_line").alias("line_no"))
    )

    ranges, range_count = _explode_line_ranges(
        trace_open_quotes(candidate_lines, ends, codec.max_field)
    )
    in_range = (
        (col("file_no") == col("taken_file"))
        & (_line_bucket("line_no") == col("cell"))
        & col("line_no").between(col("first_line"), col("last_line"))
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
    )
    merged = (
        candidate_lines.join(ranges, in_range)
        .groupBy("file", "file_no", "first_line", "line_count", "fault")
        .agg(
            record_text.alias("text"),
            *(
                count.alias(f"{name}_before")
                for name, count in _record_count_aggs().items()
            ),
        )
        .withColumnRenamed("first_line", "line_no")
    )
    deltas = {
        name: count - total(f"{name}_before")
        for name, count in _record_count_aggs().items()
    }
    reparsed, observation = observed(
        codec.parse(merged).withColumn("reason", coalesce("fault", "reason")), **deltas
    )

    if range_count <= BROADCAST_ROWS:
        unmerged = [
            _add_line_numbers(lines, broadcast_if_small(splits, split_count)).join(
                ranges, in_range, "left_anti"
            )
        ]
    else:
        # This anti join requires a shuffle, so splits that no open quote can reach bypass it.
        unmerged = [
            _add_line_numbers(lines, unreachable),
            _add_line_numbers(lines, reachable).join(ranges, in_range, "left_anti"),
        ]
    return stack([*unmerged, materialize(reparsed)]), observation.get


def _explode_line_ranges(record_starts: DataFrame) -> tuple[DataFrame, int]:
    """Explode each record's line range into one row per bucket (``cell``) it overlaps. Also return the row count."""
    last_line = col("line_no") + col("line_count") - 1
    ranges = record_starts.select(
        col("file_no").alias("taken_file"),
        col("line_no").alias("first_line"),
        last_line.alias("last_line"),
        "line_count",
        "fault",
        explode(sequence(_line_bucket("line_no"), _line_bucket(last_line))).alias(
            "cell"
        ),
    )
    ranges, observation = observed(ranges, count=F.count("*"))
    materialized = materialize_as_table(ranges)
    count = observation.get["count"]
    return broadcast_if_small(materialized, count), count


def _line_bucket(line_no: Column | str) -> Column:
    return shiftright(line_no, _BUCKET_BITS)


def _flag_reachable_splits(splits: DataFrame, max_field: int) -> DataFrame:
    """Flag splits that an open quoted field could extend into as ``reached``.

    Each line adds at least a line feed to the field, so ``max_field`` bounds the number of lines it can span.
    """
    max_line_no = (
        F.max(col("last_open") + col("shift")).over(_cumulative_file_window())
        + max_field
        + 1
    )
    return splits.withColumn(
        "reached",
        coalesce(max_line_no >= col("first_place") + col("shift"), lit(False)),
    )


def _record_count_aggs() -> dict[str, Column]:
    is_record = ~col("is_blank")
    return {
        "count": count_if(is_record),
        "accepted": count_if(is_record & col("reason").isNull()),
    }


def _cumulative_file_window() -> WindowSpec:
    return (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _is_blank() -> Column:
    return col("text").isin("", "\r")
