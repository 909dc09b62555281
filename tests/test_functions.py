"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal, localcontext

import pandas as pd
import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import ArrayType

from tests.rows import parse_datetime, make_df
from zonepulse.functions import calendar_flags, clock, coordinates, measures, text
from zonepulse.functions.strict_json import parse_strict_json
from zonepulse.settings import COMPLAINT_KEYWORDS, DateWindow
from zonepulse.sources.schemas import TEXT, struct_of


def assert_expression_results(spark, input_type: str, expression, cases: dict) -> None:
    """Assert that ``expression`` maps each key of ``cases``, supplied as column ``x``, to its expected value."""
    inputs = [
        parse_datetime(case) if input_type == "timestamp_ntz" else case
        for case in cases
    ]
    rows = (
        make_df(spark, list(enumerate(inputs)), f"id int, x {input_type}")
        .select("id", expression)
        .collect()
    )
    assert (
        dict(
            zip(
                cases,
                (row[1] for row in sorted(rows, key=lambda row: row.id)),
                strict=True,
            )
        )
        == cases
    )


def test_parse_timestamp_ntz_accepts_only_iso_strings_without_time_zone(spark):
    valid = [
        "2023-10-06",
        "2023-10-06T20:15",
        "2023-10-06 20:15:30",
        "2024-02-29T23:59:59.999999",
    ]
    valid += ["2024-03-10T02:30"]
    invalid = [
        "",
        " 2023-10-06",
        "2023-10-06 ",
        "2023-10-06\n",
        "2023-10-6",
        "2023-10",
        "2023-02-29",
        "0000-01-01",
    ]
    invalid += [
        f"2023-10-06{time}"
        for time in ("T20", "T24:00", "T20:60", "T20:15:60", "T20:15Z")
    ]
    invalid += ["2023-10-06t20:15", "2023-10-06  20:15"]
    invalid += [
        f"2023-10-06T20:15{suffix}"
        for suffix in (".5", ":30.", ":30.1234567", ":30+01:00")
    ]
    cases = {
        **{case: parse_datetime(case) for case in valid},
        **dict.fromkeys([*invalid, "２０２３-10-06", None]),
    }
    assert_expression_results(spark, "string", clock.parse_timestamp_ntz("x"), cases)


def test_truncate_to_hour_ignores_session_time_zone(spark):
    times = [
        "2024-03-10 02:30",
        "2023-11-05 01:59:59.999999",
        "1969-12-31 23:30",
        "2023-10-06 20:00",
    ]
    expected = {time: parse_datetime(time[:13] + ":00") for time in times}
    assert_expression_results(
        spark, "timestamp_ntz", clock.truncate_to_hour("x"), {**expected, None: None}
    )


def test_explode_hours_returns_every_wall_clock_hour_across_dst_transition(spark):
    hours = (
        spark.range(1)
        .select(clock.explode_hours(DateWindow(date(2024, 3, 10), date(2024, 3, 11))))
        .collect()
    )
    assert [row[0] for row in hours] == [
        parse_datetime(f"2024-03-10 {hour:02d}:00") for hour in range(24)
    ]


def test_date_window_requires_end_after_start():
    with pytest.raises(ValueError, match="must end after"):
        DateWindow(date(2024, 1, 1), date(2024, 1, 1))


@pytest.mark.parametrize(
    ("flag", "before", "first", "last", "after"),
    [
        (
            calendar_flags.is_night,
            "2023-10-06 19:59",
            "2023-10-06 20:00",
            "2023-10-07 05:59",
            "2023-10-07 06:00",
        ),
        (
            calendar_flags.is_weekend,
            "2023-10-06 23:59",
            "2023-10-07 00:00",
            "2023-10-08 23:59",
            "2023-10-09 00:00",
        ),
        (
            calendar_flags.is_friday_night,
            "2023-10-06 17:59",
            "2023-10-06 18",
            "2023-10-07 03:59",
            "2023-10-07 04",
        ),
        (
            calendar_flags.is_nye,
            "2019-12-31 17:59",
            "2019-12-31 18:00",
            "2020-01-01 03:59",
            "2020-01-01 04:00",
        ),
        (
            calendar_flags.is_halloween,
            "2031-10-31 17:59",
            "2031-10-31 18:00",
            "2031-11-01 03:59",
            "2031-11-01 04:00",
        ),
        (
            calendar_flags.is_payday_window,
            "2023-09-30 23:59",
            "2023-10-01",
            "2023-10-03 23:59",
            "2023-10-04",
        ),
        (
            calendar_flags.is_payday_window,
            "2023-10-14 23:59",
            "2023-10-15",
            "2023-10-17 23:59",
            "2023-10-18",
        ),
        (
            calendar_flags.is_holiday,
            "2023-11-22 23:59",
            "2023-11-23 00:00",
            "2023-11-23 23:59",
            "2023-11-24 00:00",
        ),
    ],
)
def test_calendar_flags_are_start_inclusive_and_end_exclusive(
    spark, flag, before, first, last, after
):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        flag("x"),
        {before: 0, first: 1, last: 1, after: 0, None: 0},
    )


def test_holidays_are_configurable(spark):
    holiday_name = calendar_flags.holiday_name("x", {date(2030, 5, 1): "Harbour Day"})
    assert_expression_results(
        spark,
        "timestamp_ntz",
        holiday_name,
        {"2030-05-01 12:00": "Harbour Day", "2023-12-25 12:00": "", None: ""},
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        calendar_flags.is_holiday("x", {}),
        {"2023-12-25 12:00": 0},
    )


def test_clipping_preserves_nulls_and_nan_is_not_positive(spark):
    assert_expression_results(
        spark, "double", measures.floor_at_zero("x"), {-1.0: 0.0, 2.0: 2.0, None: None}
    )
    assert_expression_results(
        spark, "double", measures.cap_at("x", 5.0), {9.0: 5.0, 2.0: 2.0, None: None}
    )
    assert_expression_results(
        spark,
        "double",
        measures.is_positive("x"),
        {0.1: True, 0.0: False, math.nan: False, math.inf: True},
    )


def test_percentile_rank_matches_pandas(spark):
    rows = [
        ("a", 10.0),
        ("a", 20.0),
        ("a", 20.0),
        ("a", 40.0),
        ("a", None),
        ("b", 7.0),
        (None, 1.0),
        ("c", None),
    ]
    expected = pd.DataFrame(rows, columns=["g", "x"]).groupby("g")["x"].rank(pct=True)
    df = make_df(
        spark,
        [(index, *row) for index, row in enumerate(rows)],
        "id int, g string, x double",
    )
    actual = (
        df.select("id", measures.percentile_rank("x", ["g"]).alias("x"))
        .orderBy("id")
        .toPandas()["x"]
    )
    pd.testing.assert_series_equal(actual, expected)


def test_keyword_matching_is_case_insensitive_and_whitespace_sensitive(spark):
    cases = {
        "loud music / noise": "NOISE,LOUD MUSIC",
        "Loud  Music": "",
        "Loud-Music": "",
        "Assaulted": "ASSAULT",
    }
    assert_expression_results(
        spark,
        "string",
        text.matched_keywords("x", COMPLAINT_KEYWORDS),
        {**cases, None: ""},
    )


def test_parse_strict_json_accepts_only_a_single_complete_value(spark):
    # These payloads are intentionally invalid.
    invalid = [
        '[{"a":"x"}] x',
        '[{"a":"x"}]]',
        '[{"a":"x"}]]}',
        '[{"a":"x"}],[]',
        '[{"a":"x"},{"a":',
        '[{"a":"x"},]',
    ]
    invalid += [
        '{"a":"x"}',
        "[{'a':'x'}]",
        '[{"a":[1 2]}]',
        '[{"b":NaN}]',
        '[{"a":"x\ny"}]',
        "[1]",
        "",
        "null",
        None,
    ]
    invalid += ['[{"a":"x"}],null]} <html>Busy', '[{"a":"x"}],null],"seal":"guess"} x']
    cases = {
        ' [{"b":{"a":1},"a":"\\u00e9\\n"},{}]\n': ["é\n", None],
        "[]": [],
        **dict.fromkeys(invalid),
    }
    assert_expression_results(
        spark,
        "string",
        parse_strict_json("x", ArrayType(struct_of(a=TEXT)))["a"],
        cases,
    )


def test_valid_location_requires_plain_decimal_coordinates_in_range(spark):
    valid = [
        "90 180",
        "-90.000 -180.0",
        "0 0.00000000000000000000000000000000000000001",
        "0089.9 0179.99",
        "5 99",
    ]
    invalid = ["90.00000000000000000001 1", "1 180.1", "91 1", "0 -0.0"]
    invalid += ["+1 1", "1. 1", ".5 1", "1e1 1", "n/a 1", "1 1\n"]
    is_valid = coordinates.is_valid_location(
        substring_index("x", " ", 1), substring_index("x", " ", -1)
    )
    assert_expression_results(
        spark,
        "string",
        is_valid,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_grid_cell_floors_without_precision_loss(spark):
    inputs = [
        "33",
        "33.2",
        "1.001",
        "4.35",
        "-41.6",
        "-41.6000",
        "-41.60001",
        "-0.0001",
        "-0",
        "007.9999",
        "-180",
    ]
    inputs += ["0." + "9" * 60, "-1." + "0" * 60 + "1"]
    with localcontext() as context:
        context.prec = 100
        expected = {case: math.floor(Decimal(case) * 1000) for case in inputs}
    assert_expression_results(spark, "string", coordinates.grid_cell("x"), expected)
