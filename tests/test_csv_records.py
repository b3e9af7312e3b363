"""Test the parallel CSV reader against a sequential reference parser, using synthetic valid and malformed files."""

import re
from random import Random

import pytest

from tests.support import physical_plan, rows
from watchfloor.functions.csv_text import MAX_FIELD_LENGTH
from watchfloor.jobs.checksum import recent_count_checksum
from watchfloor.jobs.grouping import group_alarms
from watchfloor.jobs.ingestion import backfill_from_csv
from watchfloor.jobs.screening import screen_alarm_csv
from watchfloor.operators import frames
from watchfloor.session import sql_settings
from watchfloor.sources import csv_records, quoted_lines
from watchfloor.sources.alarm_csv import read_alarm_csv, read_timestamped_alarms
from watchfloor.sources.csv_records import RejectedRecord, read_csv
from watchfloor.sources.exports import read_snapshot
from watchfloor.sources.tables import SchemaMismatchError

HEADER = "alarm_id,timestamp,camera_id,alarm_type\n"
UNQUOTED_FIELD_PATTERN = re.compile(r"(?:(?!\r?\n)[^,])*")

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def read_record(text, offset, max_field):
    """Parse the record at ``offset``. Return (None, fields, next offset), or (error, [], None) if it is malformed."""
    fields = []
    while True:
        if text[offset] != '"':
            value = UNQUOTED_FIELD_PATTERN.match(text, offset)[0]
            offset += len(value)
        else:
            value, offset = "", offset + 1
            while (
                offset < len(text)
                and len(value) <= max_field
                and (text[offset] != '"' or text[offset + 1] == '"')
            ):
                value += text[offset]
                offset += 2 if text[offset] == '"' else 1
            offset += 1
        fields.append(value or None)
        if len(value) > max_field:
            return "oversized_field", [], None
        if offset > len(text):
            return "unclosed_quote", [], None
        if text.startswith(("\n", "\r\n"), offset):
            return None, fields, text.index("\n", offset) + 1
        if text[offset] != ",":
            return "bad_quote", [], None
        offset += 1


def parse_sequentially(text, max_field=MAX_FIELD_LENGTH):
    """Yield (first line number, line count, error, fields, raw line if rejected) for each record."""
    offset, line_no = 0, 1
    while offset < len(text):
        next_line_offset = text.index("\n", offset) + 1
        error, fields, end_offset = read_record(text, offset, max_field)
        raw_record = text[offset : end_offset or next_line_offset]
        if raw_record not in ("\n", "\r\n"):
            yield line_no, raw_record.count("\n"), error, fields, (
                raw_record[:-1] if error else None
            )
        offset = offset + len(raw_record)
        line_no = line_no + raw_record.count("\n")


def assert_matches_sequential_parser(spark, input_dir, bodies, max_field, split_bytes):
    expected = []
    for file_no, body in enumerate(bodies):
        path = input_dir / f"part {file_no:03d}+.csv"
        path.write_bytes(f"a,unread,b\n{body}".encode())
        _, *records = parse_sequentially(
            f"a,unread,b\n{body}\n".removesuffix("\n" * body.endswith("\n")), max_field
        )
        for line_no, line_count, error, fields, text in records:
            expected.append(
                (
                    f"file:{path}",
                    line_no,
                    line_count,
                    *[*fields, None, None, None][0:3:2],
                    error,
                    text,
                )
            )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    with sql_settings(spark, settings):
        result = read_csv(
            spark, str(input_dir), {"a": "a", "b": "b"}, max_field=max_field
        )
    assert rows(result.rows.drop("file_no")) == expected
    assert [row[1:] for row in rows(result.rows, "file_no", "line_no", "file")] == [
        row[1::-1] for row in expected
    ]
    errors = [row[-2] for row in expected]
    assert (result.accepted, result.rejected) == (
        errors.count(None),
        len(errors) - errors.count(None),
    )
    return expected


def make_alarm_lines(count):
    return [
        f"ALM-{n},2026-06-20T12:00:{n % 60:02d}Z,CAM-{n},motion\n" for n in range(count)
    ]


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    with sql_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(("seed", "max_field"), [(1, 6), (2, 40)])
def test_fuzzed_quoting_matches_sequential_parser(
    spark, tmp_path, monkeypatch, seed, max_field
):
    rng = Random(seed)
    tokens = [
        '"',
        ',"',
        '"\n',
        '","',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "x",
        "é😀",
        "a,b,c\n",
    ]
    bodies = []
    for _ in range(60):
        weights = [rng.random() ** 3 for _ in tokens]
        bodies.append("".join(rng.choices(tokens, weights, k=rng.choice([3, 20, 900]))))
    bodies += [',"\n' * 301, ',"\n' + '","\n' * 300 + '"', ',"\n' + '","\n' * 300]
    monkeypatch.setattr(quoted_lines, "_BLOCK_BITS", 3)
    expected = assert_matches_sequential_parser(
        spark, tmp_path, bodies, max_field, split_bytes=1_000
    )
    assert {row[-2] for row in expected} == {
        None,
        "oversized_field",
        "bad_quote",
        "unclosed_quote",
    }
    assert sum(row[2] > 1 for row in expected) > 100


def test_max_field_length_is_inclusive(spark, tmp_path):
    bodies = []
    for size in (MAX_FIELD_LENGTH, MAX_FIELD_LENGTH + 1):
        bodies += [
            "😀" * size + "\r\n",
            '"' + '""' * size + '"\n',
            '"' + "x" * size + '"x\n',
        ]
        bodies += ['"' + "\n" * size + '"\n', '"x\n' + "é" * (size - 3) + "\n"]
    expected = assert_matches_sequential_parser(
        spark, tmp_path, bodies, MAX_FIELD_LENGTH, split_bytes=50_000
    )
    errors = [row[-2] for row in expected if row[1] == 2]
    assert errors == [
        None,
        None,
        "bad_quote",
        None,
        "unclosed_quote",
        *["oversized_field"] * 5,
    ]


def test_only_splits_near_open_quotes_are_traced(
    spark, tmp_path, monkeypatch, shuffle_output_keeps_vanishing
):
    lines = ['1,"two, quoted",3\n'] * 20_000
    traced_dfs = []
    original_trace = csv_records.trace_open_quotes
    lines[7_000:7_001] = ['1,2,"a line\n', 'break"\n']
    lines[15_000:16_000] = ['1,2,"runs away\n', *["1,2,3\n"] * 2_999]
    monkeypatch.setattr(
        csv_records,
        "trace_open_quotes",
        lambda *args: traced_dfs.append(args[0]) or original_trace(*args),
    )
    assert_matches_sequential_parser(
        spark, tmp_path, ["".join(lines)], max_field=100, split_bytes=18_000
    )
    assert traced_dfs[0].count() <= 5_000


@pytest.mark.parametrize("broadcast_rows", [-1, frames.BROADCAST_ROWS])
def test_multiline_records_span_blocks_of_blank_and_duplicate_lines(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    filler = ["\n", ",,\n", "1,2,3\n", "1,2,3\n", "\r\n"]
    bodies = ["", "".join(filler), '"\n' * 131]
    bodies += [
        "".join([*filler * 12, '1,,"\n', *filler * count, '"\n', *filler * 150])
        for count in (0, 1, 25, 26)
    ]
    for module in (frames, csv_records):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(quoted_lines, "_BLOCK_BITS", 4)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = assert_matches_sequential_parser(
            spark, tmp_path, bodies, max_field=451, split_bytes=400
        )
    assert {row[2] for row in expected} == {1, 2, 7, 127}
    assert {row[-2] for row in expected} == {None, "oversized_field", "unclosed_quote"}


def test_files_without_open_quotes_are_scanned_once_and_never_shuffled(spark, tmp_path):
    (tmp_path / "alarms.csv").write_text(
        HEADER + "".join(make_alarm_lines(50)) + '"A",,"gate ""B""",5" pipe\n'
    )
    records_df = read_alarm_csv(spark, str(tmp_path))
    assert not re.search(r"\bExchange|FileScan text|split\(", physical_plan(records_df))
    assert rows(records_df)[-1][1:] == (52, "A", None, 'gate "B"', '5" pipe')


@pytest.mark.parametrize(
    ("broken", "reason"),
    [('A,,C,"x"y', "bad_quote"), ('A,,C,"stray', "unclosed_quote")],
)
def test_rejected_record_filter_avoids_scanning_valid_records(
    spark, tmp_path, broken, reason
):
    (tmp_path / "alarms.csv").write_text(
        "".join([HEADER, *make_alarm_lines(500), f"{broken}\n", *make_alarm_lines(500)])
    )
    original_conf = spark.conf.getAll
    rejected_df = read_timestamped_alarms(spark, str(tmp_path)).rows.filter(
        "reason IS NOT NULL"
    )
    assert rows(rejected_df, "line_no", "reason", "text") == [(502, reason, broken)]
    assert 0 < count_scanned_rows(rejected_df) < 10
    assert spark.conf.getAll == original_conf


def test_line_numbers_and_reject_reasons_with_blank_duplicate_and_malformed_lines(
    spark, tmp_path
):
    valid_line = ",2026-06-20T12:00:00Z,,\n"
    naive_ts_line = "A,2026-06-20T12:00:00,C,\n"
    missing_ts_line = ",,,\n"
    multiline_record = [
        'A,2026-06-20T12:00:00Z,C,"begins\n',
        valid_line,
        naive_ts_line,
        "\n",
        'ends"\n',
    ]
    lines = [
        "\n",
        HEADER,
        valid_line,
        valid_line,
        naive_ts_line,
        naive_ts_line,
        "\r\n",
        missing_ts_line,
        HEADER,
        '"x"y\n',
        *multiline_record,
        '"stray\n',
        valid_line,
    ]
    (tmp_path / "a.csv").write_text("".join(lines), newline="")
    (tmp_path / "b.csv").write_text(HEADER)
    result = read_timestamped_alarms(spark, str(tmp_path))
    assert rows(result.rows, "line_no", "line_count", "alarm_id", "reason") == [
        (3, 1, None, None),
        (4, 1, None, None),
        (5, 1, "A", "naive_timestamp"),
        (6, 1, "A", "naive_timestamp"),
        (8, 1, None, "bad_timestamp"),
        (9, 1, "alarm_id", "bad_timestamp"),
        (10, 1, None, "bad_quote"),
        (11, 5, "A", None),
        (16, 1, None, "unclosed_quote"),
        (17, 1, None, None),
    ]
    assert rows(result.rows.filter("line_no = 11"), "alarm_type") == [
        (f"begins\n{valid_line}{naive_ts_line}\nends",)
    ]
    assert (result.accepted, result.rejected) == (4, 6)
    with pytest.raises(RejectedRecord, match="a.csv, line 5: naive_timestamp"):
        result.stop_if_rejected()


@pytest.mark.parametrize(
    ("column", "count", "reason"),
    [(0, 100, "unclosed_quote"), (3, 20_000, "oversized_field")],
)
def test_jobs_reject_only_the_line_with_an_unclosed_quote(
    spark, tmp_path, column, count, reason
):
    first_line, *other_lines = make_alarm_lines(count)
    malformed_line = ",".join(
        '"' * (index == column) + field
        for index, field in enumerate(first_line.split(","))
    )
    source = tmp_path / "alarms.csv"
    output_dirs = [str(tmp_path / name) for name in ("events", "anomalies")]
    source.write_text(HEADER + malformed_line + "".join(other_lines))
    for strict_job in (
        lambda: group_alarms(spark, str(source), *output_dirs, strict=True),
        lambda: backfill_from_csv(
            spark, str(source), str(tmp_path / "store"), "2026-06-21"
        ),
    ):
        with pytest.raises(RejectedRecord, match=f"alarms.csv, line 2: {reason}"):
            strict_job()
    assert list(tmp_path.iterdir()) == [source]

    summary_df = group_alarms(spark, str(source), *output_dirs)
    assert not summary_df.inputFiles() and rows(summary_df)[0][:3] == (
        count - 1,
        1,
        count - 1,
    )
    quarantine_df = spark.read.csv(
        rows(summary_df, "quarantine_folder")[0][0], header=True, escape='"'
    )
    assert rows(quarantine_df, "line_no", "reason", "text") == [
        ("2", reason, malformed_line.strip())
    ]
    assert rows(recent_count_checksum(spark, str(source))) == [(count - 1, 1, 0)]


def test_screening_writes_parsed_records_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    path = tmp_path / "in" / "day.csv"
    path.write_text(HEADER + 'A,soon,C,"two\nlines"\nB,,C,"stray\nD,,C,gate "B"\n')
    with pytest.raises(
        RejectedRecord, match="day.csv, line 4: bad_quote: 'B,,C,\"stray'"
    ):
        screen_alarm_csv(spark, str(path.parent), str(tmp_path / "out"), strict=True)
    report_df = screen_alarm_csv(spark, str(path.parent), str(tmp_path / "out"))
    file_uri = f"file:{path}"
    assert rows(report_df) == [
        (file_uri, 2, 2, None),
        (file_uri, 4, 1, "bad_quote"),
        (file_uri, 5, 1, None),
    ]
    assert rows(read_snapshot(spark, str(tmp_path / "out"))) == [
        (file_uri, 2, 2, "A", "soon", "C", "two\nlines"),
        (file_uri, 5, 1, "D", None, "C", 'gate "B"'),
    ]
    assert rows(read_snapshot(spark, str(tmp_path / "out-quarantine"))) == [
        (file_uri, 4, 1, "bad_quote", 'B,,C,"stray')
    ]


def test_read_reports_hidden_data_files_and_ignores_marker_files(spark, tmp_path):
    for name in ("a.csv", "_SUCCESS", ".b.csv.crc"):
        (tmp_path / name).write_text(HEADER + make_alarm_lines(1)[0])
    (tmp_path / "_empty.csv").touch()
    (tmp_path / "_temporary").mkdir()
    assert read_alarm_csv(spark, str(tmp_path)).count() == 1
    for name in ("_b.csv", ".c.csv"):
        (tmp_path / name).write_text(HEADER + make_alarm_lines(1)[0])
    for path, error_pattern in (
        (tmp_path, r"/\.c\.csv, .*/_b\.csv$"),
        (tmp_path / "*.csv", "_b"),
        (tmp_path / "_b.csv", "_b"),
    ):
        with pytest.raises(OSError, match=error_pattern):
            read_alarm_csv(spark, str(path))


def test_malformed_header_raises_and_duplicate_header_is_read_as_data(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('alarm_id,timestamp,camera_id,"alarm_type\n')
    with pytest.raises(SchemaMismatchError, match="header has a fault: unclosed_quote"):
        read_alarm_csv(spark, str(tmp_path / "broken.csv"))
    (tmp_path / "twice.csv").write_text("\n" + HEADER * 2 + make_alarm_lines(1)[0])
    assert rows(read_alarm_csv(spark, str(tmp_path / "twice.csv")), "line_no") == [
        (3,),
        (4,),
    ]
    assert rows(recent_count_checksum(spark, str(tmp_path / "twice.csv"))) == [
        (1, 1, 0)
    ]
