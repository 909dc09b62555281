"""Table-level and row-level data quality checks for the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    lit,
    struct,
    when,
)

from zonepulse.operators.marts import MART_KEYS

NON_NEGATIVE = "non_negative"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Rules:
    """Non-negative constraints on measures and not-null constraints on keys."""

    non_negative: tuple[str, ...]
    not_null: tuple[str, ...] = MART_KEYS

    def violations(self) -> list[tuple[str, str, Column]]:
        """Return the check name, column name and violation predicate for each rule."""
        return [
            *((NON_NEGATIVE, name, col(name) < 0) for name in self.non_negative),
            *((NOT_NULL, name, col(name).isNull()) for name in self.not_null),
        ]


BASIC_RULES = Rules(non_negative=("trips", "revenue", "complaints_total"))
MAIN_RULES = Rules(non_negative=("trips", "revenue", "borough_complaints_total"))


def build_quality_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per rule. A measure with no non-null values fails."""

    def build_check_result(
        check_name: str, col_name: str, is_violation: Column
    ) -> Column:
        violation_count = count_if(is_violation)
        minimum = F.min(col_name) if check_name == NON_NEGATIVE else lit(None)
        passed = (
            coalesce(minimum >= 0, lit(False))
            if check_name == NON_NEGATIVE
            else violation_count == 0
        )
        return struct(
            lit(check_name).alias("check_name"),
            lit(col_name).alias("column_name"),
            count("*").alias("checked_rows"),
            violation_count.alias("violations"),
            minimum.cast("double").alias("minimum"),
            passed.alias("passed"),
        )

    results_df = df.agg(
        array(*(build_check_result(*rule) for rule in rules.violations())).alias(
            "outcomes"
        )
    )
    all_passed = forall("outcomes", lambda result: result["passed"])
    return results_df.select(inline("outcomes"), all_passed.alias("gate_passed"))


def with_failed_columns(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_columns``, the names of the columns in which the row violates a rule."""
    failures = array(
        *(
            when(is_violation, col_name)
            for _, col_name, is_violation in rules.violations()
        )
    )
    return df.withColumn("failed_columns", array_compact(failures))
