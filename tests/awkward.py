"""A small data folder in which most values are odd and keys repeat. All of it is made up, and damaged on purpose."""

import json
import random
from datetime import date, datetime, timedelta

from emberlake.functions.text import NULL_PARTITION
from emberlake.schema import INTEGER_FIELDS
from tests.building import line, point, make_snapshot

DAYS = [
    "2023-10-31",
    "2023-11-01",
    "2023-12-19",
    "2023-12-19",
    "2023-12-19",
    "2023-12-31",
    "2024-01-01",
    "2024-01-20",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-11-31T00:00:00.000",
    "12/19/2023",
    " 2023-12-19",
    "2023-12-19",
    "2023-12-31 noon",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2023-12-19T25:00:00",
    "2023-12-19 03:00:00",
    "2024-03-10T02:30:00",
    "1969-12-31T23:59:59",
]
INTEGERS = [
    "0",
    "1",
    "2",
    "-3",
    " 3 ",
    "007",
    "+4",
    "2.9",
    ".",
    "\t5\n",
    "NA",
    "",
    "1e3",
    "٣",
    "2147483647",
    None,
]
INCIDENTS = [
    "7",
    "7",
    "7",
    "07",
    "63",
    "64",
    "-1",
    "-65",
    "2147483647",
    "-2147483648",
    "2147483648",
    "NA",
    None,
]
DISTRICTS = [
    "Harbor",
    "Harbor",
    "Harbor ",
    "harbor",
    "A/B=C",
    "50% + Peña",
    "%41",
    "ﬀ",
    "😀",
    "01",
    "",
    None,
]
BATTALIONS = ["B01", "B01", "B02", "b01", "01", "B99", "", None]
ADDRESSES = [
    "1 Main St",
    "1 Main St",
    " 1  main st ",
    "2 Peña straße",
    "2 PEÑA straße",
    "3\tElm",
    " ",
    "",
    None,
]
CODES = [
    "111 Fire",
    "111 - Fire",
    "111 FIRE",
    "111",
    " 111 Fire",
    "1 a",
    "700 False alarm",
    "700  -",
    "-",
    "",
    None,
]
CODED_FIELDS = """primary_situation action_taken_primary property_use area_of_fire_origin ignition_cause heat_source
                  item_first_ignited detectors_present automatic_extinguishing_system_present""".split()
EDGE_CASE_POINTS = [
    None,
    {"type": None, "coordinates": None},
    point(),
    point(0, 0),
    point(0, 31),
    point(31.2, -140.5),
    point("NaN", 31),
    point(None, 31),
    point(-140.5),
    point(-140.5, 31.2, 9),
    point(180, -90),
]
EDGE_CASE_PAYLOADS = [
    "",
    "  ",
    "null",
    "plain text",
    '"text"',
    "[]",
    '[{"id": "1"}]',
    " {} ",
    '{"id": "1", "incident_date": "2023-12',
    '{"id": "1"} {"id": "2"}',
    "{'id': '1'}",
    '{"id": 2, "zipcode": 117, "city": true, "box": {"a": [1]}, "point": "here", "address": null}',
    '{"ID": "3", "id": "", "say \\" it": "a \\"b\\"", "": 1}',
    '{"id": "3", "point": {"coordinates": [-140.5, "31.25"], "type": 5}}',
    '{"id": "4", "point": {"type": "Point", "coordinates": "none"}, "city": "after"}',
    '{"id": "5", "point": [1, {"city": "inside"}], "zipcode": "after"}',
]
FAILED_RESPONSES = [
    (500, None),
    (429, "[]"),
    (None, None),
    (200, "<html>"),
    (200, '[{"id": "1"'),
    (200, '{"error": 1}'),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    source = [_generate_record(rng) for _ in range(240)]
    source += rng.sample(source, 30)
    prior = [
        (
            row
            if row["incident_date"] == f"{DAYS[1]}T00:00:00.000"
            else _maybe_mutate(row, rng)
        )
        for row in source
    ]
    prior = [
        row for row in prior if not (row["incident_date"] or "").startswith(DAYS[-1])
    ]
    prior.append(
        {**source[0], "id": "withdrawn", "incident_date": "2023-11-15T00:00:00.000"}
    )
    runs, responses = _generate_runs(source, rng)
    return {
        "source_incidents": source,
        "prior_incidents": prior,
        "load_runs": runs,
        "feed_pages": responses,
        "day_snapshots": _generate_snapshots(source, rng),
        "landed_records": _generate_lines(source, rng),
        "lake_objects": _generate_objects(rng),
    }


def _generate_record(rng: random.Random) -> dict:
    def maybe_edge_case(default, edge_cases: list):
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    day = rng.choice(DAYS)
    alarm = datetime.fromisoformat(day) + timedelta(
        seconds=rng.choice([0, 1, 1800, 3601, 86_399, 604_800, 604_801])
    )
    arrival = alarm + timedelta(seconds=rng.choice([-5, 0, 200, 300, 4000]))
    close = alarm + timedelta(
        seconds=rng.choice([-1, 0, 1, 1800, 3600, 90_000, 604_800, 604_801])
    )
    timestamps = {"alarm_dttm": alarm, "arrival_dttm": arrival, "close_dttm": close}
    return {
        **{name: rng.choice(INTEGERS) for name in INTEGER_FIELDS},
        **{name: rng.choice(CODES) for name in CODED_FIELDS},
        **{
            name: maybe_edge_case(f"{ts.isoformat()}.000", EDGE_CASE_TIMES)
            for name, ts in timestamps.items()
        },
        "id": rng.choice(
            [
                "1",
                str(rng.randrange(150)),
                maybe_edge_case(str(rng.randrange(150)), [None, "", " 1"]),
            ]
        ),
        "incident_number": rng.choice([str(rng.randrange(200)), rng.choice(INCIDENTS)]),
        "call_number": maybe_edge_case(str(rng.randrange(400)), [None, ""]),
        "incident_date": maybe_edge_case(f"{day}T00:00:00.000", EDGE_CASE_DATES),
        "address": rng.choice(ADDRESSES),
        "battalion": rng.choice(BATTALIONS),
        "station_area": rng.choice(["01", "1", "", None]),
        "neighborhood_district": rng.choice(DISTRICTS),
        "supervisor_district": rng.choice(["1", "01", "", None]),
        "action_taken_other": rng.choice([None, "~", 'a|b "c"\n\\ 🔥']),
        "point": maybe_edge_case(
            point(-140.5 + rng.randrange(12) / 512, 31.25 + rng.randrange(12) / 512),
            EDGE_CASE_POINTS,
        ),
    }


def _maybe_mutate(row: dict, rng: random.Random) -> dict:
    field = rng.choice(
        [
            "incident_date",
            "close_dttm",
            "suppression_personnel",
            "battalion",
            "point",
            "id",
        ]
    )
    return {**row, field: _generate_record(rng)[field]} if rng.random() < 0.3 else row


def _drop_null_fields(row: dict) -> dict:
    return {name: value for name, value in row.items() if value is not None}


def _generate_lines(source: list[dict], rng: random.Random) -> list[dict]:
    payloads = [
        _drop_null_fields(_maybe_mutate(row, rng)) for row in rng.choices(source, k=150)
    ] + EDGE_CASE_PAYLOADS
    return [
        line(line_id, payload, rng.choice([0, 0, 30, 900]))
        for line_id, payload in enumerate(payloads)
    ]


def _generate_snapshots(source: list[dict], rng: random.Random) -> list[dict]:
    rows = []
    for day in map(date.fromisoformat, sorted(set(DAYS))):
        candidates = rng.sample(source, 12)
        for seq in rng.sample(range(9), rng.randint(1, 5)):
            records = [
                _maybe_mutate(row, rng)
                for row in rng.choices(candidates, k=rng.choice([0, 14, 14, 14]))
            ]
            landed_at = datetime(2024, 1, 8) + timedelta(seconds=rng.choice([-1, 0, 1]))
            rows += make_snapshot(day, seq, *records, landed_at=landed_at)
    return rows


def _generate_runs(
    source: list[dict], rng: random.Random
) -> tuple[list[dict], list[dict]]:
    runs, responses = [], []
    for run_id in range(30):
        limit, n_pages = rng.choice([2, 3, 3, 3, 0, -2]), rng.randrange(4)
        day_arg = rng.choice(
            [None, None, *DAYS[1:4], "2023-02-30", "2023-12-19T00", ""]
        )
        started_at = datetime(2024, 1, rng.randint(1, 5))
        runs.append(
            {
                "run_id": run_id,
                "day_arg": day_arg,
                "page_limit": limit,
                "started_at": started_at,
            }
        )
        for offset in [page * limit for page in range(n_pages + 2)] + [1]:
            attempts = rng.sample(FAILED_RESPONSES, rng.randrange(3))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2])):
                elements = [
                    _drop_null_fields(row)
                    for row in rng.sample(source, rng.randint(1, 3))
                ]
                elements += rng.choice(
                    [[], [], [None], [7, "{}", [{}]], [{"id": 1, "point": "here"}]]
                )
                attempts.append(
                    (200, json.dumps([] if offset == n_pages * limit else elements))
                )
            for status, body in rng.sample(attempts, len(attempts)):
                metadata = {
                    "response_id": len(responses),
                    "run_id": run_id,
                    "fetched_at": started_at,
                }
                responses.append(
                    {
                        **metadata,
                        "page_offset": offset,
                        "http_status": status,
                        "body": body,
                    }
                )
    return runs[1:] + [{**runs[1], "run_id": 99}], responses


def _generate_objects(rng: random.Random) -> list[dict]:
    partition_values = [
        "Harbor",
        "A%2FB%3DC",
        "A/B=C",
        "a=b",
        "50%25+x",
        "%2541",
        "%F1",
        "9%",
        "%zz",
        "",
        NULL_PARTITION,
    ]
    object_names = {
        f"incidents/{day}/_SUCCESS" for day in [*DAYS[1:6], "2023-11-15", "2023-11-16"]
    }
    for file_index in range(120):
        partition_keys = rng.choices(
            ["incident_date", "neighborhood_district", "battalion", "sub_battalion"],
            k=3,
        )
        folders = [
            rng.choice(["incidents", "incidents", "incidents", "other"]),
            rng.choice([*DAYS[:3], "2023-11-15", "2023-11-31", "None"]),
            *rng.choice([[], [], ["_temporary"]]),
            *(f"{key}={rng.choice(partition_values)}" for key in partition_keys),
        ]
        template = rng.choice(
            [
                "part-{}.parquet",
                "battalion={}.parquet",
                "{}.PARQUET",
                "{}.parquet.crc",
                "_SUCCESS",
            ]
        )
        object_names.add("/".join([*folders, template.format(file_index)]))
    return [
        {
            "object_name": name,
            "size_bytes": rng.choice([0, 2**20 - 1, 2**20]),
            "modified_at": datetime(2024, 1, day),
        }
        for name, day in zip(
            sorted(object_names), rng.choices(range(1, 29), k=len(object_names))
        )
    ]
