"""Tests for request validation, the alarm store and the latest-alarms cache. Invalid requests are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    make_payload,
    rows,
    make_write_request,
)
from watchfloor.jobs.ingestion import AlarmStore, LatestAlarmsCache
from watchfloor.operators import requests, upserts
from watchfloor.operators.recent import recent_events


def create_request_log(spark, bodies, first_id=1):
    return create_df(
        spark,
        "api_requests",
        [make_write_request(n, body) for n, body in enumerate(bodies, first_id)],
    )


@pytest.fixture
def store(spark, tmp_path):
    return AlarmStore(spark, str(tmp_path / "store"))


def test_rejection_reason_is_first_validation_error(spark):
    cases = [
        (make_payload("A", metadata={"confidence": 0.91}), None),
        (make_payload(" ", metadata=None), None),
        ("ALM-1", "malformed_json"),
        (make_payload("", Camera_Id="CAM-1"), "unknown_field"),
        (make_payload("", timestamp="soon"), "bad_field"),
        (make_payload(7), "bad_field"),
        (
            make_payload("A", timestamp="2026-06-20T12:00:00", metadata=[]),
            "naive_timestamp",
        ),
        (make_payload("A", timestamp="1781956800"), "bad_timestamp"),
        (make_payload("A", timestamp=True), "bad_timestamp"),
        (make_payload("A", timestamp=-1e-9), "bad_timestamp"),
        (make_payload("A", timestamp=10**10 + 1), "bad_timestamp"),
        (make_payload("A", metadata="{}"), "bad_metadata"),
    ]
    validated_df = requests.validate_write_requests(
        create_request_log(spark, [[body for body, _ in cases]])
    )
    reasons = rows(
        requests.explode_validated_payloads(validated_df), "payload_index", "reason"
    )
    assert reasons == [(index, reason) for index, (_, reason) in enumerate(cases)]


def test_epoch_seconds_are_parsed_exactly_and_truncated_to_microseconds(spark):
    numbers = [
        "1781956800",
        "1781956800.9999999",
        "1.7819568005e9",
        "10000000000.0000001",
    ]
    body = json.dumps([make_payload("A", timestamp="%s")] * len(numbers)).replace(
        '"%s"', "%s"
    ) % tuple(numbers)
    validated_df = requests.validate_write_requests(
        create_df(spark, "api_requests", [(1, timestamp_at(0), "/alarms/bulk", body)])
    )
    assert rows(requests.explode_validated_payloads(validated_df), "event_ts") == [
        (None,),
        (timestamp_at(0),),
        (timestamp_at(0.5),),
        (timestamp_at(0.999999),),
    ]


def test_out_of_order_bulk_reads_back_in_time_order(spark, store):
    store.ingest(
        create_request_log(
            spark,
            [
                [
                    make_payload("ALM-3", 120),
                    make_payload("ALM-1", 0),
                    make_payload("ALM-2", 60),
                ]
            ],
        )
    )
    assert rows(store.receipts()) == [(1, "accepted", 3, None)]
    recent_df = recent_events(store.alarms(), limit=3, camera_id="CAM-1")
    assert rows(recent_df, "seq_no", "alarm_id") == [
        (1, "ALM-1"),
        (2, "ALM-2"),
        (3, "ALM-3"),
    ]


def test_rejected_requests_write_only_a_receipt_and_a_quarantine_row(spark, store):
    mixed_payloads = [
        make_payload("A"),
        make_payload("B", timestamp="2026-06-20T12:00:00"),
        make_payload("C"),
    ]
    log = create_request_log(spark, [mixed_payloads, []])
    store.ingest(log.union(log))
    assert store.alarms().isEmpty()
    assert rows(store.receipts()) == [(1, "invalid", 0, 1), (2, "empty", 0, None)]
    assert rows(store.rejected_requests(), "request_id", "body", "reason") == [
        (1, json.dumps(mixed_payloads), "naive_timestamp"),
        (2, "[]", "empty_bulk"),
    ]


def test_last_write_replaces_entire_alarm_row(spark, store):
    store.ingest(
        create_request_log(
            spark,
            [
                [
                    make_payload("A", 60, metadata={"zone": 1}),
                    make_payload("A", 0, "CAM-2"),
                ]
            ],
        )
    )
    assert rows(store.alarms()) == [
        ("A", "CAM-2", timestamp_at(0), "motion", None, timestamp_at(1))
    ]


def test_metadata_round_trips(spark, store):
    metadata = {
        "zone": 'bay "4" 倉庫',
        "box": [1, 2.5, None],
        "device": {"night": True},
    }
    store.ingest(create_request_log(spark, [make_payload("A", metadata=metadata)]))
    assert json.loads(store.alarms().first()["metadata"]) == metadata


def make_request_with_metadata(request_id, metadata_json, bulk):
    """Build a request that embeds the given metadata JSON verbatim."""
    payload = make_payload("A", metadata=0)
    *envelope, body = make_write_request(
        request_id, [make_payload("B"), payload] if bulk else payload
    )
    return *envelope, body.replace('"metadata": 0', f'"metadata": {metadata_json}')


@pytest.mark.parametrize("bulk", [False, True])
def test_metadata_preserves_numeric_precision(spark, store, bulk):
    numbers = "1e400, -1E-400, 1234567890123456789012345678901234567890123, 1.2345678901234567891e3, 0.1"
    metadata_json = f'{{"z": [{numbers}], "1|": "|", "q\\"1e5": "7|\\\\", "": {{"metadata": null}}}}'
    log = create_df(
        spark, "api_requests", [make_request_with_metadata(1, metadata_json, bulk)]
    )
    payloads = requests.accepted_payloads(requests.validate_write_requests(log))
    upserted_df = upserts.upsert_events(create_df(spark, "alarm_events", []), payloads)
    for result in (store.ingest(log), store.alarms(), upserted_df):
        metadata_by_id = dict(rows(result, "alarm_id", "metadata"))
        assert json.loads(metadata_by_id["A"], parse_float=Decimal) == json.loads(
            metadata_json, parse_float=Decimal
        )
        assert metadata_by_id.get("B") is None


def test_change_log_compares_numbers_by_their_exact_value(spark):
    literals = [
        "10e399",
        "1e401",
        "1e-400",
        "-0.0",
        "0e9",
        "1" * 43,
        "1" * 42 + "2",
        "1" * 42 + ".20e1",
    ]
    log = [
        make_request_with_metadata(n, f'{{"n": {number}}}', bulk=False)
        for n, number in enumerate(literals)
    ]
    payloads = requests.accepted_payloads(
        requests.validate_write_requests(create_df(spark, "api_requests", log))
    )
    existing_df = create_df(
        spark,
        "alarm_events",
        [("A", "CAM-1", timestamp_at(0), "motion", '{"n": 1E+400}', timestamp_at(0))],
    )
    retries = [
        action == "retry"
        for _, action in rows(
            upserts.change_log(payloads, existing_df), "request_id", "action"
        )
    ]
    assert retries == [True, False, False, False, True, False, False, True]


def test_ingest_returns_stored_rows_for_alarm_ids_in_batch(spark, store):
    first_result = store.ingest(create_request_log(spark, [make_payload("A", 5)]))
    store.ingest(
        create_request_log(
            spark, [[make_payload("A", 9), make_payload("B")]], first_id=2
        )
    )
    assert rows(first_result) == [
        ("A", "CAM-1", timestamp_at(5), "motion", None, timestamp_at(1))
    ]
    assert rows(store.ingest(create_request_log(spark, [make_payload("A", 5)]))) == [
        ("A", "CAM-1", timestamp_at(9), "motion", None, timestamp_at(2))
    ]


@pytest.mark.parametrize("compact_every", [1, 24])
def test_replaying_a_request_after_a_backfill_is_a_noop(spark, store, compact_every):
    store.table.compact_every = compact_every
    first_batch = create_request_log(spark, [make_payload("A")])
    store.ingest(first_batch)
    store.backfill(
        create_df(
            spark,
            "raw_alarms",
            [(1, "A", "2026-06-20T12:00Z", "CAM-CSV", "motion", timestamp_at(-9))],
        )
    )
    store.ingest(create_request_log(spark, [make_payload("B")], first_id=2))
    store.ingest(first_batch)
    assert rows(store.alarms(), "alarm_id", "camera_id") == [
        ("A", "CAM-CSV"),
        ("B", "CAM-1"),
    ]


def test_replaying_an_old_batch_is_a_noop(spark, store):
    store.table.compact_every = 2
    first_batch = create_request_log(
        spark, [make_payload("A", 0), make_payload("B", 0)]
    )
    second_batch = create_request_log(spark, [make_payload("A", -5)], first_id=3)
    for batch in (first_batch, second_batch, first_batch, first_batch):
        store.ingest(batch)
    assert rows(store.alarms(), "alarm_id", "event_ts", "ingested_at") == [
        ("A", timestamp_at(-5), timestamp_at(3)),
        ("B", timestamp_at(0), timestamp_at(2)),
    ]
    assert store.receipts().count() == 3


def test_uncommitted_load_is_not_visible(spark, store, monkeypatch):
    def failing_upsert(*_):
        raise InterruptedError

    log = create_request_log(spark, [make_payload("A"), []])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, "upsert", failing_upsert)
        store.ingest(log)
    assert (
        store.alarms().count(),
        store.receipts().count(),
        store.rejected_requests().count(),
    ) == (0, 0, 0)
    store.backfill(create_df(spark, "raw_alarms", []))
    assert store.receipts().isEmpty()
    store.ingest(log)
    assert (
        store.alarms().count(),
        store.receipts().count(),
        store.rejected_requests().count(),
    ) == (1, 2, 1)


def test_backfill_keeps_last_line_per_alarm_and_is_idempotent(spark, store):
    store.create_if_missing(
        create_df(
            spark,
            "alarm_events",
            [
                (alarm_id, "CAM-9", timestamp_at(9), "x", "{ }", timestamp_at(9))
                for alarm_id in "AB"
            ],
        )
    )
    raw_rows = [
        (2, "A", "2026-06-20T12:00Z", "CAM-1", "motion", timestamp_at(1)),
        (1, "A", "2026-06-20T13:00Z", "CAM-1", "motion", timestamp_at(2)),
        (3, "B", "2026-06-20T12:00", "CAM-1", "motion", timestamp_at(3)),
        (4, "B", "2026-06-20T12:00Z", None, "motion", timestamp_at(4)),
    ]
    for _ in range(2):
        store.backfill(create_df(spark, "raw_alarms", raw_rows))
    assert rows(store.alarms()) == [
        ("A", "CAM-1", timestamp_at(0), "motion", None, timestamp_at(1)),
        ("B", "CAM-9", timestamp_at(9), "x", "{ }", timestamp_at(9)),
    ]
    assert rows(store.rejected_rows(), "line_no", "reason") == [
        (3, "naive_timestamp"),
        (4, "bad_field"),
    ]


def test_cache_refresh_refills_entries_and_rewrites_only_affected_cameras(spark, store):
    cache = LatestAlarmsCache(store, size=2)

    def ingest_and_refresh(request_id, *payloads):
        store.ingest(create_request_log(spark, [list(payloads)], request_id))
        cache.refresh()
        return [
            f"{camera} {alarm}"
            for camera, _, alarm in rows(
                cache.entries(), "camera_id", "seq_no", "alarm_id"
            )
        ]

    initial = (
        make_payload("A", 1),
        make_payload("B", 2),
        make_payload("C", 3),
        make_payload("D", 0),
        make_payload("Z", 0, "CAM-3"),
    )
    assert ingest_and_refresh(1, *initial) == ["CAM-1 B", "CAM-1 C", "CAM-3 Z"]
    assert ingest_and_refresh(2, make_payload("C", 3, "CAM-2")) == [
        "CAM-1 A",
        "CAM-1 B",
        "CAM-2 C",
        "CAM-3 Z",
    ]
    assert rows(cache.table.changed(after=1), "camera_id") == [("CAM-1",), ("CAM-2",)]
    assert ingest_and_refresh(3, make_payload("B", -9), make_payload("C", -9)) == [
        "CAM-1 D",
        "CAM-1 A",
        "CAM-3 Z",
    ]


@pytest.mark.parametrize("cleaned_up", [False, True])
def test_cache_refresh_catches_up_after_multiple_loads(spark, store, cleaned_up):
    store.create_if_missing().table.compact_every = 1
    cache = LatestAlarmsCache(store, size=2)
    cache.refresh()
    for request_id, body in enumerate(
        [make_payload("A", 3), make_payload("B", 2), make_payload("B", 4)], 1
    ):
        store.ingest(create_request_log(spark, [body], request_id))
    if cleaned_up:
        for folder in store.table.superseded_folders():
            (Path(folder) / "_SUCCESS").unlink()
    cache.refresh()
    assert rows(cache.entries(), "seq_no", "alarm_id") == [(1, "A"), (2, "B")]


@pytest.mark.parametrize("limit", [0, 1001])
def test_recent_events_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 1000"):
        recent_events(create_df(spark, "alarm_events", []), limit)


def test_cache_size_must_be_positive(store):
    with pytest.raises(ValueError, match="at least one"):
        LatestAlarmsCache(store, size=0)
