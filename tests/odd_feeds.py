"""A small dataset in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    make_complaint,
    make_complaint_page,
    make_weather_payload,
    make_weather_reading,
    make_trip,
    make_weather_body,
    make_zone,
)

NAN = float("nan")

# Covers both date window boundaries, calendar events, both DST transitions and implausible timestamps.
_START_TIMES = [
    *(
        "2023-09-30 22:00",
        "2023-10-06 17:00",
        "2023-10-09 01:00",
        "2023-10-23 01:00",
        "2023-10-24 22:00",
    ),
    *(
        "2023-10-31 22:00",
        "2023-11-05 00:00",
        "2023-12-15 19:00",
        "2023-12-22 19:00",
        "2023-12-24 21:00",
    ),
    *("2023-12-31 21:00", "2024-03-10 00:00", "1969-12-31 21:00"),
]
_ZONES = [
    make_zone(1, "North", ' Old "Docks", East\\West '),
    make_zone(2, "North", "Two\nlines"),
    make_zone(3, "NORTH", "", None),
    make_zone(4, "Vélo Bay", "Lünd – Park"),
    make_zone(5, None, None),
    make_zone(6, "", "#6"),
    make_zone(7, "Idle"),
]
_BOROUGHS = [
    "NORTH",
    "NORTH",
    "North",
    "north ",
    "VÉLO BAY",
    "vélo bay",
    "VELO BAY",
    "Not Stated",
    "",
    None,
]
_COMPLAINT_TYPES = [
    "Noise - Street",
    " noise - street ",
    "Disorderly Youth",
    "Assault",
    "Loud Music",
    "Loud  Music",
    "Pothole",
]
_BAD_DATES = [
    "",
    "pending",
    "2023-10-06T24:00",
    "2023-02-30",
    " 2023-10-06",
    "2023-10-06T20:00Z",
    "2023-10-06\n",
]
_COORDINATES = [
    *[
        ("33.2001", "-41.6001"),
        ("33.2011", "-41.6011"),
        ("33.20010", "-41.6001"),
        ("-0.0005", "180"),
    ]
    * 4,
    *[
        ("33.202", "-41.603"),
        ("12", "7.5"),
        ("0", "0.0"),
        ("0", "1"),
        ("90.0001", "1"),
        ("1e1", "2"),
        ("n/a", None),
    ],
    *[("5.5", "6"), ("-5.5", "-6"), ("033.3", "-041.7")],
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for all six feeds, keyed by feed name."""
    rng = Random(7)
    trips = [_random_trip(rng) for _ in range(900)]
    complaints = [_random_complaint(rng) for _ in range(500)]
    return {
        "taxi_trips": trips
        + trips[:40]
        + [{**row, "source_month": "2024-01"} for row in trips[40:50]],
        "complaints": complaints + complaints[:30],
        "complaint_pages": _random_complaint_pages(rng),
        "weather_payloads": _random_weather_payloads(rng),
        "weather_readings": [_random_weather_reading(rng) for _ in range(90)]
        + [make_weather_reading(None)],
        "zone_lookup": _ZONES,
    }


def _random_timestamp(rng: Random) -> datetime:
    offset_seconds = rng.choice([0, 1800, 3599.999999, rng.uniform(0, 3599)])
    return datetime.fromisoformat(rng.choice(_START_TIMES)) + timedelta(
        hours=rng.randrange(6), seconds=offset_seconds
    )


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_trip(rng: Random) -> dict:
    return make_trip(
        _maybe_edge_case(rng, _random_timestamp(rng).isoformat(), None),
        zone=_maybe_edge_case(rng, rng.choice([1, 1, 1, 2, 3, 4, 5, 6]), None, 99),
        distance=_maybe_edge_case(
            rng, rng.randrange(1, 80) / 8, 0.0, -1.0, NAN, None, 250_000.0
        ),
        total=_maybe_edge_case(
            rng, rng.randrange(4, 400) / 4, 0.0, -0.0, -9.5, NAN, None
        ),
        month=rng.choice(["2023-09", "2023-10", "2023-11", "2023-12", "2024-01"]),
        to=_maybe_edge_case(rng, rng.randrange(1, 7), None, 98),
        minutes=_maybe_edge_case(rng, rng.choice([5, rng.uniform(1, 90)]), 0, -3, None),
        passenger_count=_maybe_edge_case(rng, 2.0, 1.5, -0.5, NAN, None, 1e30),
        fare_amount=_maybe_edge_case(rng, 8.0, NAN, None),
    )


def _random_date_string(rng: Random, timestamp: datetime) -> str | None:
    precision = rng.choice(["minutes", "seconds", "milliseconds", "microseconds"])
    return _maybe_edge_case(
        rng,
        timestamp.isoformat(rng.choice("T "), precision),
        None,
        str(timestamp.date()),
        *_BAD_DATES,
    )


def _random_complaint(rng: Random) -> dict:
    created_at = _random_timestamp(rng)
    latitude, longitude = rng.choice(_COORDINATES)
    return make_complaint(
        _maybe_edge_case(rng, str(rng.randrange(350)), "7", "", "é"),
        _random_date_string(rng, created_at),
        kind=_maybe_edge_case(rng, rng.choice(_COMPLAINT_TYPES), None, "Nöise"),
        borough=rng.choice(_BOROUGHS),
        period=rng.choice(["2023-09-01_to_2023-11-04", "2023-11-01_to_2024-02-01"]),
        closed_date=_random_date_string(
            rng, created_at + timedelta(minutes=rng.randrange(-30, 600))
        ),
        descriptor=rng.choice([None, "Banging", 'Loud music, "all"\nnight \\ long']),
        agency=rng.choice(["CPD", "CPD", "cpd", None]),
        incident_zip=rng.choice(["00101", "101", "", "N/A", None]),
        latitude=latitude,
        longitude=longitude,
    )


def _random_complaint_pages(rng: Random) -> list[dict]:
    def make_records() -> list[dict]:
        rows = [
            {**_random_complaint(rng), "intake": {"channel": ["phone"]}}
            for _ in range(25)
        ]
        return [
            {key: value for key, value in row.items() if rng.random() < 0.95}
            for row in rows
        ]

    periods = [
        ("2023-10-01", "2023-11-01"),
        ("2023-10-24", "2024-01-01"),
        ("2023-10-06T20:00", "2023-12-24"),
    ]
    valid_pages = [
        make_complaint_page(page_id, make_records(), *periods[page_id % 3])
        for page_id in range(12)
    ]
    valid_body = json.dumps(make_records())
    bad_bodies = [
        None,
        "",
        " ",
        "[]",
        "null",
        valid_body[:-40],
        valid_body + " x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        '{"error":1}',
    ]
    bad_bodies += [
        valid_body[:-1] + ",null]",
        valid_body[:-1] + ",7]",
        "<html>Busy</html>",
    ]
    return [
        *valid_pages,
        {**valid_pages[0], "page_id": 50},
        make_complaint_page(51, make_records(), "soon", "2023-11-01"),
        *(
            make_complaint_page(100 + index, body)
            for index, body in enumerate(bad_bodies)
        ),
    ]


def _random_weather_payloads(rng: Random) -> list[dict]:
    def make_payload(payload_id: int) -> dict:
        start = datetime.fromisoformat(rng.choice(_START_TIMES[:6]))
        times = [
            _maybe_edge_case(
                rng, (start + timedelta(hours=step // 2)).isoformat(), None
            )
            for step in range(10)
        ]
        hourly_fields = {
            name: [
                _maybe_edge_case(rng, rng.randrange(5) / 16, None, 2) for _ in times[1:]
            ]
            + [None]
            for name in ("temperature_2m", "precipitation", "snowfall")
        }
        end = start.date() + timedelta(rng.randrange(2))
        fetched_at = rng.choice(["2024-01-02 08:00", "2024-01-03 08:00"])
        return make_weather_payload(
            payload_id,
            make_weather_body(times, **hourly_fields),
            str(start.date()),
            str(end),
            fetched_at,
        )

    times = ["2023-10-06T20:00", "2023-10-06T21:00"]
    bad_bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"hourly":[1]}',
        make_weather_body(times)[:-3],
        make_weather_body(times) + "}",
    ]
    bad_bodies += [
        make_weather_body([]),
        make_weather_body(times, snowfall=[0]),
        make_weather_body(times, snowfall="none"),
    ]
    bad_bodies += [
        make_weather_body(["2023-10-06T25:00"]),
        make_weather_body(times, "9.5"),
    ]
    bad_bodies += [make_weather_body(times, weathercode=[1.5, 2])]
    return [
        *map(make_payload, range(24)),
        make_weather_payload(50, make_weather_body(times), start="2023/10/06"),
        make_weather_payload(51, make_weather_body(times), end="2023-02-30"),
        *(
            make_weather_payload(100 + index, body, fetched="2024-02-01 00:00")
            for index, body in enumerate(bad_bodies)
        ),
    ]


def _random_weather_reading(rng: Random) -> dict:
    timestamp = _random_timestamp(rng).replace(
        minute=_maybe_edge_case(rng, 0, 30), second=0, microsecond=0
    )
    measurements = (
        _maybe_edge_case(rng, rng.choice([0.0, 0.0, 0.05, 0.1, 0.15]), None, NAN)
        for _ in range(3)
    )
    period = rng.choice(["2023-09-01_2023-11-01", "2023-11-01_2024-04-01"])
    return make_weather_reading(timestamp.isoformat(), *measurements, period=period)
