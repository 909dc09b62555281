"""Data quality gates that fail the run on an invalid mart or publish only its valid rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size

from zonepulse.functions.columns import sum_where
from zonepulse.operators.quality import (
    BASIC_RULES,
    MAIN_RULES,
    Rules,
    build_quality_report,
    with_failed_columns,
)
from zonepulse.operators.relational import union_batches
from zonepulse.runtime import checkpoint, run_concurrently
from zonepulse.sources.table import Table
from zonepulse.sources.warehouse import Warehouse


class QualityGateError(Exception):
    """Raised when a table fails its quality checks. ``report`` holds the result of every check."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def run_quality_gate(table: Table, rules: Rules = BASIC_RULES) -> DataFrame:
    """Validate every row of a table and return the report, or raise ``QualityGateError`` listing failed columns."""
    report = checkpoint(build_quality_report(table.read(), rules))
    if failures := [
        f"{check.column_name} ({check.check_name})"
        for check in report.collect()
        if not check.passed
    ]:
        raise QualityGateError(
            f"{table.path} failed its checks on {', '.join(failures)}", report
        )
    return report


def validate_and_publish(
    mart: DataFrame, warehouse: Warehouse, rules: Rules = MAIN_RULES
) -> None:
    """Overwrite the published mart with the valid rows and the quarantine table with the invalid rows.

    ``mart`` is scanned twice, so pass the stored mart to avoid recomputing it.
    """
    validated = with_failed_columns(mart, rules)
    is_valid = size("failed_columns") == 0
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.published_gold.replace,
                validated.filter(is_valid).drop("failed_columns"),
            ),
            partial(warehouse.quarantined_gold.replace, validated.filter(~is_valid)),
        ],
    )


def summarize_publication(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of published and quarantined rows and trips, plus published revenue."""
    is_published = col("failed_columns").isNull()
    return (
        union_batches(
            warehouse.published_gold.read(), warehouse.quarantined_gold.read()
        )
        .groupBy(col("hour").cast("date").alias("gold_day"))
        .agg(
            count_if(is_published).alias("published_rows"),
            count_if(~is_published).alias("quarantined_rows"),
            sum_where(is_published, "trips").alias("published_trips"),
            sum_where(~is_published, "trips").alias("quarantined_trips"),
            sum_where(is_published, "revenue").alias("published_revenue"),
        )
    )
