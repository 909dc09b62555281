"""Row-level upserts and deletes that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from zonepulse.operators.relational import get_changed_rows, join_null_safe
from zonepulse.runtime import cached
from zonepulse.sources.table import CommitMetadata, Table

MAX_BROADCAST_KEYS = 1_000_000


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Insert rows with new keys and update existing ones. The keys must determine a row's partition.

    By default, a change replaces the existing row, which is idempotent. If given, ``combine`` reduces the
    existing rows and their changes to one row per key. If that is not idempotent, record the batch ID in
    ``notes``, which is committed atomically with the data, and skip batches the table has already recorded.

    Up to ``MAX_BROADCAST_KEYS`` changed keys are broadcast to avoid shuffling existing rows in the joins.
    """
    if not table.exists():
        table.replace(changes, notes)
        return
    with cached(changes):
        affected = table.partitions_of(changes)
        if not affected and not notes:
            return
        can_broadcast = sum(affected.values()) <= MAX_BROADCAST_KEYS
        target_df = table.read(affected)
        keys_df = changes.select(*keys).hint("broadcast" if can_broadcast else "merge")
        updated_df = changes
        if combine:
            updated_df = combine(
                join_null_safe(target_df, keys_df, keys, "left_semi").unionByName(
                    changes
                )
            )
        merged_df = join_null_safe(target_df, keys_df, keys, "left_anti").unionByName(
            updated_df
        )
        # Rebalance after a shuffle join; otherwise every task would write a small file for each table partition.
        table.replace_partitions(
            merged_df if can_broadcast else table.grouped(merged_df), notes=notes
        )


def delete(table: Table, deletes_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete the rows whose keys appear in ``deletes_df``. The keys must determine a row's partition."""
    if affected := table.partitions_of(deletes_df):
        remaining_df = join_null_safe(
            table.read(affected), deletes_df.select(*keys), keys, "left_anti"
        )
        table.replace_partitions(remaining_df, emptied=affected)


def get_pending_changes(
    table: Table, df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that are missing from the table or differ in any of ``compare_cols``."""
    return get_changed_rows(
        df, table.read(or_empty=df.schema), keys, compare_cols
    ).drop("change_kind")
