"""Tests for key lookups and their I/O cost, using synthetic stores and requests."""

import json
import shutil
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    xxhash64,
)

from tests.support import (
    timestamp_at,
    create_df,
    make_payload,
    rows,
    make_write_request,
)
from watchfloor.jobs.ingestion import AlarmStore
from watchfloor.operators import restriction
from watchfloor.operators.requests import validate_write_requests
from watchfloor.operators.restriction import (
    MOST_LISTED,
    MOST_RANGES,
    SemiJoinFilter,
    compute_covering_ranges,
)
from watchfloor.session import IN_FILTER_THRESHOLD_KEY, sql_settings
from watchfloor.sources import files
from watchfloor.sources.drop_folder import DropFolder
from watchfloor.sources.files import get_total_size
from watchfloor.sources.versioned import BatchLog, KeyedTable, listing_once
from watchfloor.streaming.live_ingestion import IngestStream

KEY_VALUE_SCHEMA = "key int, value bigint"


# For accurate byte counts, disable checksums, read-ahead and vectored I/O (which Hadoop doesn't count).
READ_METRICS_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "64",
    "parquet.hadoop.vectored.io.enabled": "false",
}


@contextmanager
def counting_bytes(spark, counts):
    """Append the number of file bytes read in the block to ``counts``, limiting IN pushdown to short lists."""

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_bytes_read()
    with sql_settings(spark, {**READ_METRICS_CONF, IN_FILTER_THRESHOLD_KEY: "10"}):
        yield
    counts.append(get_bytes_read() - bytes_before)


def create_request_log(spark, *bodies, first_id=1):
    return create_df(
        spark,
        "api_requests",
        [
            make_write_request(request_id, body)
            for request_id, body in enumerate(bodies, first_id)
        ],
    )


def create_alarm_store(spark, path, num_alarms):
    """Create a store with about ten alarms per camera; cameras and timestamps are uncorrelated with alarm IDs."""
    alarms = spark.range(num_alarms).select(
        concat(lit("ALM-"), "id").alias("alarm_id"),
        concat(lit("CAM-"), pmod(F.hash("id"), lit(num_alarms // 10))).alias(
            "camera_id"
        ),
        timestamp_micros(pmod(xxhash64("id"), lit(10**15))).alias("event_ts"),
        lit("motion").alias("alarm_type"),
        lit(None).alias("metadata"),
        timestamp_seconds(lit(0)).alias("ingested_at"),
    )
    return AlarmStore(spark, str(path)).create_if_missing(alarms)


def test_random_key_access_reads_similar_bytes_in_a_10x_larger_store(spark, tmp_path):
    lookup_bytes, stream_bytes = [], []
    for num_alarms in (300_000, 3_000_000):
        job = IngestStream(
            create_alarm_store(spark, tmp_path / str(num_alarms), num_alarms),
            list_size=10,
        )
        job.newest.refresh()
        ids = [
            f"ALM-{number}"
            for number in Random(num_alarms).sample(range(num_alarms), 1_000)
        ]
        with counting_bytes(spark, lookup_bytes):
            assert rows(job.store.lookup(ids), "alarm_id") == sorted(zip(ids))
        with counting_bytes(spark, stream_bytes):
            job._load(
                validate_write_requests(
                    create_request_log(
                        spark,
                        [make_payload(alarm_id, 0, "CAM-NEW") for alarm_id in ids],
                    )
                ),
                0,
            )
        reassigned_df = job.newest.entries().filter(col("alarm_id").isin(ids))
        assert rows(reassigned_df, "camera_id", "alarm_id") == [
            ("CAM-NEW", alarm_id) for alarm_id in sorted(ids)[-10:]
        ]
    assert (
        lookup_bytes[1] < 2 * lookup_bytes[0] and stream_bytes[1] < 2 * stream_bytes[0]
    )
    assert stream_bytes[1] < get_total_size(spark, job.store.path) / 5


def test_lookups_reflect_upserts_across_loads_and_compactions(spark, tmp_path):
    store = create_alarm_store(spark, tmp_path, 20)
    rng = Random(1)
    store.table.compact_every = 1
    ids = [f"ALM-{number}" for number in range(25)] + [
        " ALM-1",
        "alm-1",
        "it's \\ ${odd} 😀",
    ]
    for request_id in range(1, 5):
        changed_ids = rng.sample(ids, 12)
        updates = [
            make_payload(
                alarm_id,
                rng.randrange(3),
                rng.choice("ABC"),
                metadata={"n": request_id},
            )
            for alarm_id in changed_ids
        ]
        store.ingest(create_request_log(spark, updates, first_id=request_id))
    assert store.table.last_compaction > 0
    assert rows(store.lookup([*ids, *ids, "", None])) == rows(store.alarms())
    assert rows(
        store.lookup(create_df(spark, "alarm_id string", zip(ids)), version=1)
    ) == rows(store.alarms(1))
    assert rows(store.lookup(changed_ids[0]), "alarm_id", "metadata") == [
        (changed_ids[0], '{"n":4}')
    ]
    assert (
        store.lookup([]).isEmpty()
        and AlarmStore(spark, str(tmp_path / "none")).lookup("ALM-1").isEmpty()
    )


def test_trace_rejected_reports_whether_alarms_exist_in_store(spark, tmp_path):
    bodies = [
        (
            "/alarms/bulk",
            [
                make_payload("lost"),
                make_payload("lost"),
                make_payload("later", 5),
                7,
                [make_payload("nested")],
                None,
            ],
        ),
        (
            "/alarms",
            [
                make_payload("lost"),
                {"alarm_id": 7},
                {"alarm_id": ""},
                {"Alarm_ID": "other case"},
            ],
        ),
        ("/alarms/bulk", {"alarm_id": "ALM-1"}),
        ("/alarms", make_payload("later", 9, "CAM-9")),
        ("/health", make_payload("no write")),
    ]
    log = [
        (request_id, timestamp_at(request_id), path, json.dumps(body))
        for request_id, (path, body) in enumerate(bodies)
    ] * 2
    log += [
        (8, timestamp_at(8), "/alarms", '{"alarm_id": "cut"'),
        (9, timestamp_at(9), "/alarms", '{"alarm_id": "twice", "a": 1, "a": 1}'),
    ]
    store = create_alarm_store(spark, tmp_path, 10)
    store.ingest(create_df(spark, "api_requests", log))
    assert rows(
        store.trace_rejected(),
        "alarm_id",
        "rejected_requests",
        "last_rejected_at",
        "found",
        "camera_id",
    ) == [
        ("ALM-1", 1, timestamp_at(2), True, "CAM-0"),
        ("later", 1, timestamp_at(0), True, "CAM-9"),
        ("lost", 2, timestamp_at(1), False, None),
    ]


@pytest.mark.parametrize("spelled", [int, lambda number: b"ALM-%09d" % number])
def test_covering_ranges_are_tight_for_dense_new_ids_and_sparse_old_ids(spelled):
    sparse_ids = Random(1).sample(range(10**8), 1_000)
    values = sorted(map(spelled, [*sparse_ids, *range(10**8, 10**8 + 50_000)]))
    in_list, ranges = compute_covering_ranges(values)
    assert len(in_list) <= MOST_LISTED and len(ranges) <= MOST_RANGES
    assert all(
        any(lower <= value <= upper for lower, upper in ranges)
        for value in set(values) - set(in_list)
    )
    probe_values = map(spelled, range(0, 10**8, 10**4))
    assert (
        sum(
            any(lower <= value <= upper for lower, upper in ranges)
            for value in probe_values
        )
        < 100
    )


@pytest.mark.parametrize(
    "limits", [{}, {"MOST_LISTED": 4, "MOST_RANGES": 2}, {"BROADCAST_ROWS": 5}]
)
def test_in_list_and_range_filters_select_the_same_rows(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(restriction, name, limit)
    schema = (
        "small int, large bigint, name string, time timestamp, day date, share double"
    )
    records = [
        (
            -n,
            n * 10**15,
            f"'{n}é",
            timestamp_at(n * 10**8),
            timestamp_at(n * 10**5).date(),
            n / 7,
        )
        for n in range(-99, 99)
    ]
    lookup_keys = [*Random(2).sample(records, 30), (None,) * 6]
    assert rows(
        SemiJoinFilter(create_df(spark, schema, lookup_keys))(
            create_df(spark, schema, records)
        )
    ) == sorted(lookup_keys[:-1])


def test_batch_log_finds_batches_across_digit_prefix_directories(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batches = [0, 9, 10, 99, 100, 1234]
    with listing_once(str(tmp_path.parent)):
        for batch in batches:
            log.write(batch, create_df(spark, KEY_VALUE_SCHEMA, [(1, batch)]))
            assert log.last_batch() == batch
    assert [log.last_batch(max_batch) for max_batch in (-1, 8, 9, 98, 1233)] == [
        -1,
        0,
        9,
        10,
        100,
    ]
    assert rows(log.read(after=0, through=100), "value") == [(9,), (10,), (99,), (100,)]


def test_upsert_file_listing_cost_does_not_scale_with_history(
    spark, tmp_path, monkeypatch
):
    listing_counts = []
    original_glob = files._glob
    single_row_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)])

    def counting_glob(*args):
        entries = original_glob(*args)
        listing_counts[-1] += 1 + len(entries)
        return entries

    for num_batches in (199, 1999):
        table = KeyedTable(
            spark, str(tmp_path / str(num_batches)), KEY_VALUE_SCHEMA, ["key"]
        )
        table.upsert(0, single_row_df)
        for batch in map(str, range(1, num_batches)):
            folder = Path(
                table.changes.path,
                f"{len(batch):02d}",
                *batch[:-1],
                f"{int(batch):012d}.000001",
            )
            shutil.copytree(
                Path(table.changes.path, "01", "000000000000.000001"), folder
            )
        assert table.version == num_batches - 1
        table.replace(num_batches - 9, single_row_df)
        listing_counts.append(0)
        with monkeypatch.context() as patch, listing_once(str(tmp_path)):
            patch.setattr(files, "_glob", counting_glob)
            table.add(num_batches, single_row_df)
        assert rows(table.read()) == [(1, 2, num_batches)]
    assert listing_counts[1] < 1.5 * listing_counts[0] < 199


def test_sweep_avoids_a_py4j_call_per_old_file(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for number in range(1_000):
        (tmp_path / "in" / f"{number}.csv").write_text("old")
    folder = DropFolder(spark, str(tmp_path / "in"), str(tmp_path / "annex"))
    client = spark.sparkContext._gateway._gateway_client
    commands, original_send = [], client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda text, **kwargs: commands.append(text) or original_send(text, **kwargs),
    )
    folder.sweep()
    assert 0 < sum(command.startswith("c\n") for command in commands) < 50
