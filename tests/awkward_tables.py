"""Small synthetic tables covering edge cases: ties, boundary values, orphan rows, duplicates and malformed text.

The data is skewed: one camera accounts for a third of all alarms. All values are generated for the tests.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

START_DATE = datetime(2026, 5, 5, tzinfo=timezone.utc)
NUM_DAYS = 49

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "NULL",
    "#1",
    "ｍ",
    "🔥",
    '"',
]
OUTCOMES = ["false_alarm"] * 5 + ["true_alarm", "true_alarm", "ignored", "False_Alarm"]
ALARM_GAPS_SECONDS = [
    0,
    1e-6,
    2.5,
    15,
    30,
    59.999999,
    60,
    60,
    60.000001,
    120,
    600,
    900,
    3600,
    86400,
]
RESPONSE_TIMES_SECONDS = [
    -2 * 86400,
    -301,
    -300,
    -1,
    0,
    5,
    5,
    10.005,
    146.095,
    299.999999,
    300,
    300.000001,
    600,
    86400,
    3 * 86400,
]
DELAYS_SECONDS = [0, 0, 1, 30, 3600, 3600.000001, -3600, -3600.000001, 1800, 5 * 86400]
INVALID_TIMESTAMPS = [
    None,
    "n/a",
    "2026-06-01",
    "2026-06-01T10:00:00",
    "2026-02-30T00:00:00Z",
    " 2026-06-01T10:00:00Z",
]
METADATA = [
    "{}",
    '{"confidence": 0.5, "zone": "gate"}',
    '{"zone": "gate", "confidence": 5e-1}',
    '{"confidence": "0.5", "a.b": [1, {"c": null}], "Zone": true}',
    '{"confidence": 100, "zone": null, "device": {"confidence": 1}}',
    '{"device": {"confidence": 1.0}, "zone": null, "confidence": 1E2}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = Random(seed)
    camera_ids = [-3, 0, *range(1, 12), 2**40]
    alarms = _alarms(rng, [*camera_ids[:-2], 2**40, 999])
    dispositions = _generate_dispositions(rng, alarms)
    return {
        "sites": [
            (n, n % 3, rng.choice(["Acme", "ACME"]), f"site {n}", "north", "UTC")
            for n in range(5)
        ],
        "cameras": [
            (
                camera,
                [0, 1, 1, 2, 3, 77][camera % 6],
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(["active", "gone"]),
                START_DATE.date(),
            )
            for camera in camera_ids
        ],
        "alarms": alarms,
        "dispositions": dispositions,
        "model_predictions": _generate_predictions(rng, alarms),
        "disposition_history": _generate_history(rng, alarms, dispositions),
        "disposition_feed": _generate_feed(rng, alarms),
        "history_lookups": _generate_lookups(rng, camera_ids),
        "raw_alarms": _generate_raw_alarms(rng),
        "alarm_files": _files(rng),
        "alarm_events": _generate_stored_alarms(rng),
        "api_requests": _generate_requests(rng),
    }


def _add_seconds(time: datetime, seconds: float) -> datetime:
    return time + timedelta(seconds=seconds)


def _random_boundary_time(
    rng: Random, days: int = NUM_DAYS, origin: datetime = START_DATE
) -> datetime:
    """Return a random timestamp on or near a day or ten-minute boundary."""
    boundary_seconds = rng.randrange(days) * 86400 + rng.choice([0, 0, 600, 43200])
    return _add_seconds(
        origin, boundary_seconds + rng.choice([0, 0, -1e-6, 1e-6, -30, -60, -2.5])
    )


def _generate_alarm_bursts(rng: Random, cameras: list, count: int) -> list[tuple]:
    """Generate (camera, timestamp) pairs in bursts.

    The first camera is the hot key, the second starts reporting late, and the third stops early.
    """
    events = []
    while len(events) < count:
        camera = cameras[0] if rng.random() < 1 / 3 else rng.choice(cameras)
        time = _random_boundary_time(rng)
        day = (time - START_DATE).days
        if (camera == cameras[1] and day < NUM_DAYS - 5) or (
            camera == cameras[2] and day > 30
        ):
            continue
        for _ in range(rng.randrange(1, 7)):
            events.append((camera, time))
            time = _add_seconds(time, rng.choice(ALARM_GAPS_SECONDS))
    rng.shuffle(events)
    return events


def _random_alarm_type(rng: Random) -> str:
    return rng.choice(["motion", "person"] * 8 + EDGE_CASE_STRINGS)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _format_random_timestamp(rng: Random, time: datetime) -> str:
    """Format a timestamp using a randomly chosen supported format and UTC offset."""
    offset_minutes, zone_suffix = rng.choice(
        [(0, "Z"), (0, "-00"), (120, "+02"), (330, "+0530"), (-1080, "-18:00")]
    )
    local = (time + timedelta(minutes=offset_minutes)).replace(tzinfo=None)
    variants = [
        local.isoformat(),
        local.isoformat(" "),
        local.isoformat(timespec="microseconds") + "999",
    ]
    if not local.microsecond:
        variants.append(
            f"{local:%Y%m%dT%H%M%S}"
            if local.second
            else local.isoformat(timespec="minutes")
        )
    return rng.choice(variants) + zone_suffix


def _alarms(rng: Random, camera_ids: list[int]) -> list[tuple]:
    return [
        (n, *event, _random_alarm_type(rng))
        for n, event in enumerate(_generate_alarm_bursts(rng, camera_ids, 2500))
    ]


def _generate_dispositions(rng: Random, alarms: list[tuple]) -> list[tuple]:
    """Generate one disposition for most alarms and two for a few, plus some orphans with no matching alarm."""
    reviewed_alarms = [
        *rng.sample(alarms, 1500),
        *alarms[:30],
        *((-n, 0, START_DATE, "") for n in range(1, 9)),
    ]
    dispositions = []
    for disposition_id, (alarm_id, camera_id, time, _) in enumerate(reviewed_alarms):
        acknowledged_at = _add_seconds(time, rng.choice(RESPONSE_TIMES_SECONDS))
        dispatched_at = (
            _add_seconds(acknowledged_at, rng.choice(RESPONSE_TIMES_SECONDS))
            if rng.random() < 0.1
            else None
        )
        outcome = "false_alarm" if camera_id in (4, 5) else rng.choice(OUTCOMES)
        dispositions.append(
            (
                disposition_id,
                alarm_id,
                outcome,
                int(rng.expovariate(0.3)),
                acknowledged_at,
                dispatched_at,
            )
        )
    return dispositions


def _generate_predictions(rng: Random, alarms: list[tuple]) -> list[tuple]:
    confidences = [
        "-0.100",
        "0.000",
        "0.499",
        "0.500",
        "0.550",
        "0.551",
        "0.700",
        "0.950",
        "1.000",
        "1.001",
    ]
    return [
        (
            prediction_id,
            rng.randrange(-10, len(alarms) // 4),
            rng.choice(["false_alarm", "false_alarm", "true_alarm", "unknown"]),
            Decimal(rng.choice(confidences)),
            rng.choice(["v9", "v10", "V9", "v9 "]),
            _random_boundary_time(rng, days=1),
        )
        for prediction_id in range(1500)
    ]


def _generate_history(
    rng: Random, alarms: list[tuple], dispositions: list[tuple]
) -> list[tuple]:
    rows = {}
    for _ in range(600):
        month = datetime(
            rng.choice([2024, 2025]),
            rng.choice([5, 6, 7, 8, 12]),
            1,
            tzinfo=timezone.utc,
        )
        time, alarm_id = _random_boundary_time(rng, 3, month), rng.randrange(200)
        rows[alarm_id, time] = (
            rng.randrange(200),
            alarm_id,
            rng.choice([-3, -3, 1, 2, 5, 999]),
            time,
        )
    for disposition_id, alarm_id, *_ in dispositions[:60]:
        _, camera_id, time, _ = alarms[alarm_id]
        ids = rng.choice(
            [
                (disposition_id, alarm_id),
                (disposition_id, 10**6 + alarm_id),
                (10**6, alarm_id),
            ]
        )
        rows[ids[1], time] = (*ids, camera_id, time)
    return [
        (
            *row,
            rng.choice(OUTCOMES),
            1,
            time,
            _maybe_null(rng, _add_seconds(time, rng.choice(RESPONSE_TIMES_SECONDS))),
            time,
        )
        for (_, time), row in rows.items()
    ]


def _generate_feed(rng: Random, alarms: list[tuple]) -> list[tuple]:
    messages = []
    for message_id in rng.sample(range(10_000), 400):
        time = _random_boundary_time(rng, days=4)
        alarm_id = rng.choice([rng.randrange(-5, 40), rng.randrange(len(alarms))])
        fields = [
            rng.randrange(1500, 2200),
            alarm_id,
            rng.choice(OUTCOMES),
            1,
            time,
            time,
        ]
        messages.append(
            (message_id, time, *(_maybe_null(rng, field) for field in fields))
        )
    return messages + messages[:20] + messages[:1] * 200


def _generate_lookups(rng: Random, camera_ids: list[int]) -> list[tuple]:
    lookups = [
        (
            -1,
            -3,
            datetime.min.replace(tzinfo=timezone.utc),
            datetime.max.replace(tzinfo=timezone.utc),
            None,
        )
    ]
    for lookup_id in range(150):
        start = _random_boundary_time(
            rng, 3, datetime(2024, rng.choice([5, 6, 7]), 1, tzinfo=timezone.utc)
        )
        end = _add_seconds(
            start, rng.choice([-60, 0, 1e-6, 30, 600, 86400, 30 * 86400, 400 * 86400])
        )
        fields = [
            rng.choice([-3, -3, 1, *camera_ids]),
            start,
            end,
            rng.choice([None, None, *OUTCOMES[4:]]),
        ]
        lookups.append((lookup_id, *(_maybe_null(rng, field) for field in fields)))
    return lookups


def _generate_raw_alarms(rng: Random) -> list[tuple]:
    cameras = ["CAM-1", "CAM-10", "CAM-2", "cam-2", None, *EDGE_CASE_STRINGS]
    return [
        (
            line * 3,
            _maybe_null(rng, f"ALM-{rng.randrange(1500)}"),
            (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.04
                else _format_random_timestamp(rng, time)
            ),
            camera,
            _maybe_null(rng, _random_alarm_type(rng)),
            _add_seconds(time, rng.choice(DELAYS_SECONDS)),
        )
        for line, (camera, time) in enumerate(
            _generate_alarm_bursts(rng, cameras, 2000)
        )
    ] + [
        (-2, "ALM-0", "0001-01-01T00:00:00Z", "CAM-1", "reset", START_DATE),
        (-1, *[None] * 4, START_DATE),
    ]


def _files(rng: Random) -> list[tuple]:
    contents = [
        None,
        "",
        "\r\n\n",
        "alarm_id,timestamp,camera_id,alarm_type",
        "alarm_id,Timestamp\n1,2\n",
    ]
    for _ in range(25):
        header = [
            "alarm_id",
            "timestamp",
            "camera_id",
            "alarm_type",
            *rng.choice([[], ["note"], ["camera_id"]]),
        ]
        rng.shuffle(header)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerows([*rng.choice([[], [[]]]), header])
        for _ in range(rng.randrange(12)):
            time = _format_random_timestamp(
                rng, _add_seconds(START_DATE, 60 * rng.randrange(2))
            )
            record = [
                (
                    time
                    if name == "timestamp"
                    else rng.choice(["x"] * 25 + ["", *EDGE_CASE_STRINGS])
                )
                for name in header
            ]
            writer.writerow(
                rng.choice([record] * 9 + [[], record[:-1], [*record, "surplus"]])
            )
        contents.append(
            rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)])
        )
    return [
        (
            f"{rng.choice(['_', 'a b+%', 'é/'])}{n}.csv",
            _add_seconds(START_DATE, rng.randrange(6) * 1e-6),
            content,
        )
        for n, content in enumerate(contents)
    ]


def _generate_stored_alarms(rng: Random) -> list[tuple]:
    invalid_metadata = [None, "[1]", "null", "not json", '{"confidence": 1} trailing']
    return [
        (
            f"ALM-{n}",
            f"CAM-{n % 4}",
            _add_seconds(START_DATE, n % 7 * 86400),
            "motion",
            rng.choice(METADATA + invalid_metadata),
            _random_boundary_time(rng),
        )
        for n in range(240)
    ]


def _generate_payload(rng: Random) -> str:
    """Generate a JSON alarm payload that often duplicates a stored alarm and occasionally has one invalid field."""
    alarm_number = rng.choice([7, rng.randrange(400), rng.randrange(400)])
    time = _add_seconds(
        START_DATE, rng.choice([alarm_number % 7] * 2 + [rng.randrange(20)]) * 86400
    )
    fields = {
        "alarm_id": json.dumps(f"ALM-{alarm_number}"),
        "camera_id": json.dumps(
            f"CAM-{rng.choice([alarm_number % 4] * 5 + [0, 'ü?'])}"
        ),
        "timestamp": rng.choice(
            [json.dumps(_format_random_timestamp(rng, time)), str(time.timestamp())]
        ),
        "alarm_type": json.dumps(rng.choice(["motion"] * 30 + EDGE_CASE_STRINGS)),
    }
    if rng.random() < 0.7:
        fields["metadata"] = rng.choice([*METADATA, "null"])
    if rng.random() < 0.05:
        name = rng.choice(
            ["alarm_id", "camera_id", "timestamp", "metadata", "Alarm_Id"]
        )
        fields[name] = rng.choice(
            ['""', "-1", "null", "true", "[]", '"2026-06-01T10:00"', '{"a": 1, "a": 2}']
        )
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields.items()) + "}"


def _generate_requests(rng: Random) -> list[tuple]:
    invalid_bodies = [None, "", "[]", "null", "[1]", "{", "{'a': 1}", "[{},]"]
    invalid_bodies += [f"{_generate_payload(rng)} x", f"[{_generate_payload(rng)}]]"]
    query_strings = [
        "",
        "",
        "?limit=1",
        "?limit=003",
        "?limit=1000",
        "?limit=0",
        "?limit=1001",
        "?limit=",
        "?limit=٣",
        "?x",
    ]
    requests = []
    for request_id in rng.sample(range(10_000), 1800):
        draw = rng.random()
        if draw < 0.7:
            camera = rng.choice([0, 0, 0, 0, 0, 1, 2, 9, "ü?"])
            path = f"/cameras/CAM-{camera}/recent{rng.choice(query_strings)}"
            body = None
        elif draw < 0.87:
            path, body = "/alarms", _generate_payload(rng)
        elif draw < 0.95:
            path = "/alarms/bulk"
            body = f" [{', '.join(_generate_payload(rng) for _ in range(rng.randrange(6)))}]\n"
        else:
            path = rng.choice(["/alarms", "/alarms/bulk", "/alarms/", "/health"])
            body = rng.choice(invalid_bodies)
        requests.append((request_id, _random_boundary_time(rng, days=5), path, body))
    return requests + requests[:60]
