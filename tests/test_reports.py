"""Test reports on edge cases that rarely occur in typical data."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import unhex

from tests.compare import assert_same_rows
from tests.rows import (
    parse_datetime,
    make_complaint,
    make_df,
    make_weather_reading,
    make_trip,
    values,
)
from zonepulse.models.features import ModelSpec
from zonepulse.operators import weather
from zonepulse.operators.complaints import VERSION_FIELDS
from zonepulse.plans import marts, windows
from zonepulse.queries.catalog import get_named_queries
from zonepulse.queries.models import NEXT_MONTH
from zonepulse.reports.audits import audit_complaint_overlap, compute_net_revenue
from zonepulse.reports.changes import feature_drift
from zonepulse.reports.requests import find_hotspots
from zonepulse.reports.zones import compute_label_distribution
from zonepulse.runtime import run_concurrently
from zonepulse.settings import MART_WINDOW
from zonepulse.sources import schemas
from zonepulse.sources.feeds import Feeds


def test_hotspots_connect_diagonal_cells_across_equator_but_not_antimeridian(spark):
    zigzag_cells = [(y, -(y % 2)) for y in range(-30, 30)]
    antimeridian_cells = [(5, 179_999), (6, -180_000)]
    sparse_cells = [(1_000 + 2 * step, 7) for step in range(200)]

    def make_cell_complaints(y: int, x: int, count: int) -> list[dict]:
        coordinates = {
            "latitude": f"{(y + 0.5) / 1000:.4f}",
            "longitude": f"{(x + 0.5) / 1000:.4f}",
        }
        return [make_complaint(str(key), None, **coordinates) for key in range(count)]

    rows = [
        row
        for cell in zigzag_cells + antimeridian_cells
        for row in make_cell_complaints(*cell, 4)
    ]
    rows += [row for cell in sparse_cells for row in make_cell_complaints(*cell, 1) * 5]
    expected = [(*cell, 4, -30, 0, 60, 240) for cell in zigzag_cells] + [
        (*cell, 4, *cell, 1, 4) for cell in antimeridian_cells
    ]
    assert values(find_hotspots(make_df(spark, rows, schemas.COMPLAINTS))) == sorted(
        expected
    )


def test_temperature_is_valid_until_next_reading_for_up_to_three_hours(spark):
    readings = [
        make_weather_reading("2023-10-06 08:00", 1.0),
        make_weather_reading("2023-10-06 08:30", 2.0),
        make_weather_reading("2023-10-06 10:00", None),
    ]
    hourly_df = weather.weather_hourly(
        weather.normalize_readings(make_df(spark, readings, schemas.WEATHER_READINGS))
    )
    temp_by_time = {
        "07:59": None,
        "08:00": 1.0,
        "08:29:59": 1.0,
        "08:30": 2.0,
        "11:30": 2.0,
        "11:30:00.000001": None,
    }
    expected = [
        (None, None),
        *(
            (parse_datetime(f"2023-10-06 {time}"), temp_c)
            for time, temp_c in temp_by_time.items()
        ),
    ]
    times_df = make_df(spark, [row[:1] for row in expected], "time timestamp_ntz")
    assert (
        values(
            weather.join_latest_temperature(
                times_df, "time", weather.build_temperature_intervals(hourly_df, 3)
            )
        )
        == expected
    )


def test_streak_ends_on_gap_or_label_change_and_ties_resolve_to_earliest(spark):
    start = parse_datetime("2023-10-06 17:00")
    labels = ["A", None, "A", "A", "B", "A", "A"]
    rows = [
        (start + timedelta(hours=step), 1, label)
        for step, label in enumerate(labels)
        if label
    ]
    assert values(
        compute_label_distribution(
            make_df(
                spark, rows, "hour timestamp_ntz, zone_id bigint, zone_cluster string"
            )
        )
    ) == [
        (1, "A", 5, 5 / 6, 3, 3, 2, parse_datetime("2023-10-06 19:00")),
        (1, "B", 1, 1 / 6, 1, 1, 1, parse_datetime("2023-10-06 21:00")),
    ]


def test_refund_cancels_one_matching_charge(spark):
    rows = [make_trip(None, None, month="a")] * 3 + [
        make_trip(None, None, total=-10.0, month="b")
    ]
    rows += [
        make_trip(None, None, distance=0.0, total=amount, month="a")
        for amount in (4.0, -4.0)
    ]
    assert values(compute_net_revenue(make_df(spark, rows, schemas.TRIPS))) == [
        (None, None, 3, 30.0, 1, 10.0, 20.0, 1, -4.0)
    ]


def test_overlap_audit_detects_any_field_change(spark):
    # Synthetic values for two adjacent fields that could collide if naively concatenated, normalized or truncated.
    collision_cases = [
        ((None, None), ("", None)),
        ((None, None), ("null", None)),
        (("a", None), (None, "a")),
        (("ab", "c"), ("a", "bc")),
        (("a,b", "c"), ("a", "b,c")),
        (("a,1:b", "c"), ("a", "b,1:c")),
        (("a", "b"), ("A", "b")),
        (("a", "b"), ("a ", "b")),
        (("\u00e9", "b"), ("e\u0301", "b")),
        (("a" * 5000 + "b", None), ("a" * 5000 + "c", None)),
    ]
    pairs = [
        [{"descriptor": descriptor, "agency": agency} for descriptor, agency in pair]
        for pair in collision_cases
    ]
    pairs += [[{}, {name: "2023-10-06 20:00"}] for name in VERSION_FIELDS]
    rows = [
        make_complaint(str(key), "2023-10-06T20:00") | fields
        for key, pair in enumerate(pairs)
        for fields in pair
    ]
    audit_df = audit_complaint_overlap(make_df(spark, rows, schemas.COMPLAINTS))
    assert values(audit_df, "distinct_keys", "keys_changed") == [
        (len(pairs), len(pairs))
    ]


def test_overlap_audit_detects_change_in_invalid_utf8_bytes(spark):
    # Synthetic corrupt descriptors: neither byte is valid UTF-8.
    df = make_df(
        spark,
        [make_complaint("1", "2023-10-06", descriptor=byte) for byte in ("FE", "FF")],
        schemas.COMPLAINTS,
    )
    corrupt_df = df.withColumn("descriptor", unhex("descriptor").cast("string"))
    assert values(audit_complaint_overlap(corrupt_df), "keys_changed") == [1]


def test_duplicates_are_not_counted_as_changes_even_without_key_or_date(spark):
    rows = [
        make_complaint(key, "2023-10-06", borough=None, descriptor="")
        for key in ("1", "1", None, None, "")
    ]
    rows += [
        make_complaint(
            "1",
            "2023-10-06",
            borough=None,
            descriptor="",
            period="2023-10-05_to_2023-11-05",
        )
    ]
    rows += [
        make_complaint("1", None),
        make_complaint("1", None),
        make_complaint("2", None),
        make_complaint("2", "pending"),
    ]
    audit_df = audit_complaint_overlap(make_df(spark, rows, schemas.COMPLAINTS))
    assert values(audit_df) == [
        (None, 4, 2, 0, 1, 2.0),
        (date(2023, 10, 6), 6, 3, 1, 0, 2.0),
    ]
    assert audit_complaint_overlap(make_df(spark, [], schemas.COMPLAINTS)).isEmpty()


def test_feature_drift_matches_kolmogorov_smirnov_statistic(spark, many_partitions):
    rng = np.random.default_rng(1)
    specs = [ModelSpec("toy", "y", "guess", ("x", "same"))]
    baseline = rng.normal(0, 1, 400).round(1)
    current = rng.normal(0.5, 2, 150).round(1)
    baseline_df, current_df = (
        make_df(spark, [(x, 7) for x in sample.tolist()], "x double, same int")
        for sample in (baseline, current)
    )
    ks_statistic = max(
        abs((baseline <= x).mean() - (current <= x).mean())
        for x in [*baseline, *current]
    )
    unchanged, drifted = values(feature_drift(baseline_df, current_df, specs))
    assert unchanged == ("same", 400, 150, 7.0, 7.0, 0.0, 0)
    out_of_range_count = ((current < baseline.min()) | (current > baseline.max())).sum()
    assert drifted[1:] == pytest.approx(
        (400, 150, baseline.mean(), current.mean(), ks_statistic, out_of_range_count)
    )
    assert values(feature_drift(baseline_df, current_df.limit(0), specs))[0] == (
        "same",
        400,
        0,
        7.0,
        None,
        None,
        None,
    )


def test_reports_from_stored_marts_match_reports_from_feeds(spark, odd_dir, warehouse):
    marts.build_marts(Feeds(spark, odd_dir), warehouse)
    windows.write_window_mart(warehouse, NEXT_MONTH)

    def assert_report_matches_query(name: str) -> None:
        reports = windows.StoredReports(
            warehouse, NEXT_MONTH if name == "feature_drift" else MART_WINDOW
        )
        assert_same_rows(
            getattr(reports, name)(), get_named_queries()[name](spark, odd_dir)
        )

    run_concurrently(
        spark,
        [
            partial(assert_report_matches_query, name)
            for name in windows.REPORT_NAMES
            if name != "zone_changes"
        ],
    )
