"""Build a small data directory of edge-case rows.

All data is synthetic, including the deliberately corrupted JSON and bytes.
"""

import json
import random
from pathlib import Path

from railwait.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import at, make_prediction, write_rows

STATIONS = [
    ("Quay", -38.2, 0.0001),
    ("Quay West", -38.2, -0.011),
    ("Quay Far West", -38.2, -0.022),
    ("St. Ann's (East)", -38.2, 0.0001),
    ("Émbry", 10.0, 179.9999),
    ("Ombry", 10.0, -179.9999),
    ("\U0001f687 Halt", 89.9999, 10.0),
    ("Ａ Halt", 89.9999, -170.0),
    ("", 1.0, 1.0),
    ("No Longitude", -38.0, None),
    ("Not A Number", float("nan"), 0.0),
    ("Endless", float("inf"), 0.0),
    ("Off The Globe", 100.0, 200.0),
    ("Never Served", -38.2, -0.016),
]
UNLISTED_STATIONS = [
    None,
    "quay",
    " Quay  West ",
    "Émbry",
    "Xmbry",
    "Qauy",
    "Halt",
    'a"b\\\n',
    "x" * 300,
]
LINES = ["Red", "Red", "Blue", "red", "Émbry & Quays", "", None]
WAITS = [
    None,
    -90,
    -1,
    0,
    9,
    15,
    60,
    89,
    90,
    118,
    119,
    120,
    149,
    150,
    299,
    300,
    1799,
    1800,
    50_000,
]

RECORD = {"id": "7", "lineName": "Red", "stationName": "Quay", "timeToStation": 119}
OBJECTS = [
    json.dumps(RECORD, indent=2),
    json.dumps(RECORD | {"ingested_at": "2024-02-05T00:00:00", "batch_index": None}),
    json.dumps(
        RECORD | {"ingested_at": "not a time", "stationName": "Émbry", "id": 17}
    ),
    json.dumps(
        RECORD | {"ingested_at": 5, "timeToStation": -3, "id": True, "lineName": ""}
    ),
    json.dumps(
        RECORD | {"id": {"b": 1, "a": [None]}, "lineName": 1.5, "timeToStation": 300}
    ),
    json.dumps(
        RECORD | {"lineName": None, "stationName": None, "timeToStation": 2**40}
    ),
    *(
        json.dumps(RECORD | {"timeToStation": w})
        for w in (None, "90", 90.5, 90.0, 2**63, [1], "")
    ),
    json.dumps(
        {"extra": RECORD, "value": [], "whole": None, "TIMETOSTATION": 4, "": 0}
    ),
    json.dumps({f"key{number}": None for number in range(12, 0, -1)}),
    '\r\n\t {"timeToStation": 1e2, "quote\\"d": "\\ud83d\\ude87"} \n',
    "{}",
]
QUOTED_OBJECT = json.dumps(OBJECTS[0])
OTHER_VALUES = [
    "null",
    " null\n",
    '"null"',
    "17",
    "1.5",
    "true",
    QUOTED_OBJECT,
    "[]",
    '""',
]
ARRAYS = [
    f"[{', '.join(OBJECTS)}]",
    f" [ {', '.join(OTHER_VALUES + OBJECTS[:3])} ]",
    f"[null, {OBJECTS[0]}]",
    f"[[{OBJECTS[0]}]]",
    *(f"[{OBJECTS[0]}, {'1, ' * count}{OBJECTS[1]}]" for count in (10, 11, 12)),
    f"[{'1, ' * 11}2]",
]
TRUNCATED_JSON = [OBJECTS[0][:-2], f"[{OBJECTS[0]},"]
INVALID_JSON = [
    "",
    " \n",
    *TRUNCATED_JSON,
    "{'id': 1}",
    "<html>",
    "{} {}",
    "[] x",
    "01",
]
DOCUMENTS = OBJECTS + OTHER_VALUES + ARRAYS + INVALID_JSON


def predictions(rng: random.Random) -> list[dict]:
    """Generate poll sequences with intervals and delays at and around every threshold."""
    intervals = [0.000001, 59.999999, 60, 120, 120, 120, 300, 300.000001, 1800]
    delays = [-1, 5.25, 120, 120.000001, 600, 600.000001, 100_000]
    names = [name for name, _, _ in STATIONS[:-1]] + UNLISTED_STATIONS
    rows = []
    for day in (1, 2, 6, 12):
        poll_time = day * 86_400 - 1500
        for _ in range(25):
            poll_time += rng.choice(intervals)
            for _ in range(30):
                row = make_prediction(
                    rng.choice(
                        [
                            f"{day}",
                            f"{day}",
                            f"-{day}",
                            f"{poll_time // 600}",
                            "9",
                            "",
                            None,
                        ]
                    ),
                    rng.choice(LINES),
                    rng.choice(names[:2] if rng.random() < 0.6 else names),
                    rng.choice(WAITS),
                    poll_time,
                    vehicle_id=rng.choice(["1", "1", "2", None]),
                    direction=rng.choice(["inbound", "outbound", None]),
                    batch_index=rng.randrange(3),
                    consumed_at=at(poll_time + rng.choice(delays)),
                )
                rows += [row] * rng.choice([1, 1, 1, 3])
    return rows + [
        make_prediction(line_name="Lone", station="Never Served", seconds=None)
    ]


def feed_snapshots(rng: random.Random) -> list[tuple]:
    responses = [(200, body, None) for body in [*DOCUMENTS, None]]
    responses += [(status, ARRAYS[0], None) for status in (399, 400, 503, None)]
    responses += [(None, None, "timed out"), (200, ARRAYS[0], "")]
    polls = [
        ("feed/a", at(1000 * step), *response)
        for step, response in enumerate(responses)
    ]
    response_pool = [(200, ARRAYS[2], None)] * 4 + [
        (200, "[]", None),
        (200, "[1]", None),
    ]
    response_pool += [(None, None, "reset")] * 5
    for url in ("feed/b", "feed/unlisted"):
        polls += [
            (url, at(900 * rng.randrange(40)), *rng.choice(response_pool))
            for _ in range(80)
        ]
    ids = rng.sample(range(-(10**6), 10**6), len(polls))
    return [(snapshot_id, *poll) for snapshot_id, poll in zip(ids, polls)]


def topic_messages(rng: random.Random) -> list[tuple]:
    values = [None, b"\xff", b'{"id": "\xc3"}', b'"\xed\xa0\x80"'] + [
        d.encode() for d in DOCUMENTS
    ]
    messages = [(0, 2**31 + n, value, n * 7) for n, value in enumerate(values * 2)]
    messages += [
        (1, 262_100 + n, rng.choice(values), rng.randrange(900)) for n in range(90)
    ]
    messages += [
        (2, 262_130 + n, b"ping", 119.999999 if n < 20 else 120) for n in range(41)
    ]
    rows = [
        (offset, partition, "raw", None, value, at(time))
        for partition, offset, value, time in messages
    ]
    return rows + rng.sample(rows[:-41], 30) + rows[-9:-7]


def bronze_files(rng: random.Random) -> list[tuple]:
    partition_offsets = [(0, 2**31 + rng.randrange(-5, 60)) for _ in range(70)]
    partition_offsets += [(1, 262_100 + rng.randrange(70)) for _ in range(70)]
    partition_offsets += [(7, 0), (7, 10**7), (7, 2**63 - 1)]
    names = [
        f"arrivals_raw_2024020{5 + n % 2}T235959{n:06d}_p{partition}_o{offset}.json"
        for n, (partition, offset) in enumerate(partition_offsets)
    ]
    names += [
        "arrivals_raw_20240230T000000000000_p0_o1.json",
        "arrivals_raw_20240205T250000000000_p0_o1.json",
        "arrivals_raw_20240205T000000000000_p2147483648_o1.json",
        "arrivals_raw_20240205T000000000000_p0_o9223372036854775808.json",
        "arrivals_raw_20240310T023000000000_p007_o002.json",
        "arrivals_raw_20240205T000000000000_p0_o1.json.tmp",
        "arrivals_raw_20240205T000000000000_p0_o1.json\n",
        "copy_of_arrivals_raw_20240205T000000000000_p0_o1.json",
        "Arrivals_raw_1.json",
        "arrivals_raw_.json",
    ]
    return [
        (
            name,
            at(7 * rng.randrange(150) + rng.choice([0, 600])),
            DOCUMENTS[n % len(DOCUMENTS)],
        )
        for n, name in enumerate(names)
    ]


def staged_files() -> list[tuple]:
    lines = [
        '{"seconds": 1}',
        '{"seconds": "1"}',
        '{"seconds": 1.0}',
        "[]",
        " \t\r",
        "",
        '{"sec',
    ]
    nested = '{"é": {"seconds": 1}}'
    contents = ["", "\n \n", f"{lines[0]}\r\n{lines[0]}\n", "\n".join(lines), nested]
    files = [
        (f"transformed_{n}.json", at(n * 43_200), text)
        for n, text in enumerate(contents)
    ]
    return files + [
        (name, at(0), lines[0]) for name in ("Transformed_1.json", ".hidden", "_x")
    ]


def lake_files() -> list[tuple]:
    sizes = {
        "a.parquet": 2**33,
        "b.PARQUET": 131_072,
        ".a.crc": 0,
        "é": 0,
        "Z": 0,
        "_SUCCESS": 0,
    }
    files = [(f"v/gold/{name}", "gold", size, at(0)) for name, size in sizes.items()]
    return files + [("loose", "Gold", 393_216, at(0))]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    tables = {
        "stations": STATIONS,
        "feed_endpoints": [
            ("feed/a", "Red"),
            ("feed/b", "Blue"),
            ("feed/idle", "Green"),
        ],
        "predictions": predictions(rng),
        "feed_snapshots": feed_snapshots(rng),
        "topic_messages": topic_messages(rng),
        "bronze_files": bronze_files(rng),
        "staged_files": staged_files(),
        "lake_files": lake_files(),
    }
    for name, rows in tables.items():
        write_rows(
            table_path(str(data_dir), name),
            rng.sample(rows, len(rows)),
            TABLE_SCHEMAS[name],
        )


def write_empty_tables(data_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(data_dir), name), [], schema)
