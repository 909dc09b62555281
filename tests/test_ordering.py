"""Test cumulative counts, quantiles, splits and earliest rows against brute force, with groups spanning partitions."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.rows import parse_datetime, make_complaint, make_df, values
from zonepulse.operators.complaints import get_earliest_complaints
from zonepulse.operators.ordering import compute_exact_quantiles, with_cumulative_counts
from zonepulse.operators.splits import split_chronological, split_random
from zonepulse.queries import models
from zonepulse.sources import schemas

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_cumulative_counts_continue_across_range_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), value, rng.randrange(4))
        for value in range(600)
    ]
    group_sizes = Counter()
    running_counts = Counter()
    expected = []
    for group, _, copies in rows:
        group_sizes[group] += copies
    for group, value, copies in rows:
        expected.append(
            (
                value,
                running_counts[group],
                running_counts[group] + copies,
                group_sizes[group],
            )
        )
        running_counts[group] += copies
    rng.shuffle(rows)
    result_df = with_cumulative_counts(
        make_df(spark, rows, "g string, x int, copies bigint"),
        ["g"],
        ["x"],
        copies="copies",
    )
    assert (
        values(result_df, "x", "rows_before", "rows_through", "group_rows") == expected
    )


def test_exact_quantiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(-3, 9) for _ in range(500)],
        "one band": [100 + rng.random() / 1e6 for _ in range(400)],
        "ties": [float(rng.choice([1, 1, 1, 2, 50])) for _ in range(301)] + [None],
        "far apart": [0.0, 100.0],
        None: [7.5],
        "no values": [None, None],
    }
    probabilities = {
        "least": 0.0,
        "median": 0.5,
        "p66": 0.66,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = make_df(
        spark,
        [(group, x) for group, samples in groups.items() for x in samples],
        "g string, x double",
    )
    actual = {
        row.g: row
        for row in compute_exact_quantiles(
            df, ["g"], "x", probabilities, {"size": F.count("*")}
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for group, samples in groups.items():
        non_null = [x for x in samples if x is not None]
        assert actual[group]["size"] == len(samples)
        for name, probability in probabilities.items():
            assert actual[group][name] == (
                pytest.approx(np.quantile(non_null, probability), rel=1e-12)
                if non_null
                else None
            )


@pytest.mark.parametrize(("count", "train"), [(1, 0), (7, 5), (35, 28)])
def test_chronological_split_rounds_train_size_down(spark, count, train):
    df = spark.range(count).select(
        (col("id") / 3).cast("int").alias("hour"), (-col("id")).alias("zone_id")
    )
    sorted_rows = values(split_chronological(df), "hour", "zone_id", "row_no", "split")
    assert [row[2:] for row in sorted_rows] == [
        (i, "train" if i <= train else "test") for i in range(1, count + 1)
    ]


def test_random_split_depends_only_on_data_and_seed(spark):
    df = spark.range(101).select(col("id").alias("hour"), lit(1).alias("zone_id"))
    split_rows = values(split_random(df))
    assert sum(row[2] == "test" for row in split_rows) == 21
    assert values(split_random(df.orderBy(desc("hour")).repartition(3))) == split_rows
    assert values(split_random(df, seed=1)) != split_rows


def test_random_split_is_balanced_across_zones_months_and_hours(spark, medium_dir):
    split_pdf = models.split_random(spark, medium_dir).toPandas()
    is_test = split_pdf["split"] == "test"
    assert is_test.sum() == math.ceil(len(split_pdf) / 5)
    assert (
        not split_pdf.isna().any(axis=None)
        and not split_pdf.duplicated(["hour", "zone_id"]).any()
    )
    for key in (
        split_pdf["zone_id"],
        split_pdf["hour"].dt.strftime("%Y-%m"),
        split_pdf["hour"].dt.hour,
    ):
        test_fractions = (
            is_test.groupby(key).agg(["size", "mean"]).query("size >= 1000")["mean"]
        )
        assert len(test_fractions) and test_fractions.between(0.13, 0.27).all()


def test_earliest_complaints_paginate_across_duplicate_rows(spark):
    rng = Random(3)
    times = [
        f"2023-10-06T0{hour}:{minute}" for hour in range(8) for minute in ("00", "30")
    ]
    rows = [
        make_complaint(rng.choice(["10", "9", "a"]), rng.choice(times))
        for _ in range(200)
    ]
    edge_case_rows = [make_complaint("1", "2023-12-01", period="later")] * 9 + [
        make_complaint("0", "pending"),
        make_complaint("0", None),
    ]
    result_df = get_earliest_complaints(
        make_df(spark, rows + edge_case_rows, schemas.COMPLAINTS),
        limit=50,
        offset=7,
        page_size=20,
    )

    sorted_rows = sorted(
        (parse_datetime(row["created_date"]), row["unique_key"]) for row in rows
    )
    expected = [
        (
            rows[0]["source_period"],
            row_no,
            (row_no - 1) // 20 * 20,
            *sorted_rows[row_no - 1],
        )
        for row_no in range(8, 58)
    ]
    expected += [
        ("later", row_no, 0, parse_datetime("2023-12-01"), "1") for row_no in (8, 9)
    ]
    assert (
        values(
            result_df,
            "source_period",
            "row_no",
            "page_offset",
            "created_at",
            "unique_key",
        )
        == expected
    )
