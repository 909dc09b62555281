"""Test that query plans scale to large inputs: minimal scans, column pruning, predicate pushdown and no reparsing."""

from __future__ import annotations

import re

import pytest

from zonepulse.operators import pages
from zonepulse.queries.views import Views
from zonepulse.reports.audits import audit_complaint_overlap
from zonepulse.sources.upserts import get_pending_changes


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_main_mart_scans_each_feed_once_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(Views(spark, small_dir).main_mart())
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert len(scans) == 4
    assert [
        "tpep_pickup_datetime",
        "pulocationid",
        "trip_distance",
        "total_amount",
    ] in scans
    assert ["created_date", "borough"] in scans
    assert (
        "GreaterThanOrEqual(tpep_pickup_datetime" in plan
        and "GreaterThan(total_amount,0.0)" in plan
    )
    assert (
        "GreaterThanOrEqual(created_date,2023-10-01), LessThan(created_date,2024-01-01)"
        in plan
    )
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_dates_and_pages_are_parsed_once(spark, small_dir, plan_of):
    views = Views(spark, small_dir)
    assert plan_of(views.main_mart()).count("RLIKE") == 1
    assert (
        plan_of(
            pages.extract_valid_records(pages.parse_pages(views.complaint_pages()))
        ).count('{"values":[')
        == 1
    )


def test_page_validation_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(
        pages.validate_pages(Views(spark, small_dir).complaint_pages())
    )


def test_overlap_audit_scans_once_without_sorting_or_shuffling_compared_fields(
    spark, small_dir, plan_of
):
    plan = plan_of(audit_complaint_overlap(Views(spark, small_dir).complaints()))
    scan_plan, aggregate_plan = re.split(
        r"\n\(\d+\) (?:Sort|\w*Aggregate|Exchange)", plan, maxsplit=1
    )
    assert "descriptor" in scan_plan and "descriptor" not in aggregate_plan
    assert "partial_count" in aggregate_plan.partition("Exchange")[0]
    assert plan.count("ReadSchema") == plan.count("sha2(") == 1


def test_main_mart_respects_disabled_broadcast_threshold(spark, small_dir, plan_of):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(
        Views(no_broadcast_session, small_dir).main_mart()
    )


def test_pending_changes_skip_join_when_table_does_not_exist(spark, warehouse, plan_of):
    assert "Join" not in plan_of(
        get_pending_changes(warehouse.gold, spark.range(3), ["id"], ["id"])
    )
