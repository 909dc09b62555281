"""Live tables built from streams of complaint pages and landed complaints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    upper,
)
from pyspark.sql.streaming import StreamingQuery

from zonepulse.functions.clock import truncate_to_hour, hours, month_label
from zonepulse.operators import bursts
from zonepulse.operators.pages import (
    extract_valid_records,
    parse_for_landing,
    get_unparseable_pages,
)
from zonepulse.operators.relational import join_null_safe, union_batches
from zonepulse.runtime import cached
from zonepulse.settings import COMPLAINT_KEYWORDS
from zonepulse.sources.table import Table
from zonepulse.sources.upserts import upsert
from zonepulse.sources.warehouse import Warehouse
from zonepulse.streaming.batches import (
    append_once,
    build_batch_metadata,
    is_batch_committed,
    start,
)

_COUNT_KEYS = ("complaint_hour", "borough")
_REQUEST_KEYS = (*_COUNT_KEYS, "unique_key")
_COUNTED_FIELDS = ("unique_key", "created_date", "complaint_type", "borough")


def stream_page_counts(
    pages: DataFrame,
    warehouse: Warehouse,
    keywords: Sequence[str] = COMPLAINT_KEYWORDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_page_counts``: distinct requests and total deliveries per hour and upper-cased borough.

    Unparseable pages are quarantined in ``live_rejected_pages``.
    """
    counts = warehouse.live_page_counts
    key_table = warehouse.live_page_keys

    def update_counts(parsed: DataFrame, batch_id: int) -> None:
        with cached(_count_deliveries(parsed, keywords)) as incoming:
            seen_keys = key_table.read(
                key_table.partitions_of(incoming),
                or_empty=incoming.drop("deliveries").schema,
            )
            # A small batch is broadcast in this semi-join, so the stored keys are scanned but not shuffled.
            duplicates = join_null_safe(seen_keys, incoming, _REQUEST_KEYS, "left_semi")
            joined = join_null_safe(
                incoming,
                duplicates.withColumn("complaints", lit(0)),
                _REQUEST_KEYS,
                "left",
            )
            with cached(joined.fillna(1, ["complaints"])) as requests:
                # Commit the counts first so a replayed batch never counts its own keys as duplicates.
                if not is_batch_committed(counts, batch_id):
                    upsert(
                        counts,
                        _sum_counts(requests),
                        _COUNT_KEYS,
                        _sum_counts,
                        build_batch_metadata(batch_id),
                    )
                append_once(
                    key_table,
                    requests.filter(col("complaints") == 1).select(*_REQUEST_KEYS),
                    batch_id,
                )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_for_landing(batch, _COUNTED_FIELDS)) as parsed:
            update_counts(parsed, batch_id)
            append_once(
                warehouse.live_rejected_pages, get_unparseable_pages(parsed), batch_id
            )

    return start("page_counts", pages, process_batch, warehouse, interval)


def _count_deliveries(parsed: DataFrame, keywords: Sequence[str]) -> DataFrame:
    return (
        extract_valid_records(parsed, keywords)
        .filter(isnotnull("unique_key"))
        .groupBy(
            truncate_to_hour("created_at").alias("complaint_hour"),
            upper("borough").alias("borough"),
            "unique_key",
        )
        .agg(count("*").alias("deliveries"))
    )


def _sum_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_COUNT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("complaints", "deliveries"))
    )


def stream_bursts(
    complaints: DataFrame,
    warehouse: Warehouse,
    min_requests: int = bursts.MIN_BURST_REQUESTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_bursts``: runs of complaints from one address with at least ``min_requests`` request keys.

    Shorter runs are also stored, since a late row may extend one or merge two. Only the runs affected
    by a batch are recounted, and only their monthly partitions are rewritten. The update is idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(bursts.aggregate_hourly_keys(batch)) as hourly_keys:
            _extend_runs(hourly_keys, warehouse, min_requests)
            # Write the keys last to avoid reading them back when counting requests per run.
            append_once(
                warehouse.live_sightings, hourly_keys.drop(*bursts.SPAN), batch_id
            )

    return start(
        "bursts",
        bursts.select_address_events(complaints),
        process_batch,
        warehouse,
        interval,
    )


def _extend_runs(
    hourly_keys: DataFrame, warehouse: Warehouse, min_requests: int
) -> None:
    """Merge a batch's ``aggregate_hourly_keys`` output into the stored runs and bursts for the same addresses."""
    key_table = warehouse.live_sightings
    runs = warehouse.live_runs
    burst_table = warehouse.live_bursts
    spans = bursts.aggregate_hourly_spans(hourly_keys)
    new_keys = hourly_keys.drop(*bursts.SPAN)
    ((first_month, batch_months, batch_hours),) = hourly_keys.agg(
        month_label(F.min("burst_start") - hours(1)),
        collect_set(runs.partition_label()),
        bursts.count_covered_hours(),
    ).collect()

    address_columns = list(bursts.ADDRESS)
    if batch_hours <= bursts.MAX_BROADCAST_HOURS:
        addresses, unfiltered_months = (
            broadcast(hourly_keys.select(address_columns)),
            set(),
        )
    else:
        # Filtering by this many addresses would shuffle the stored runs twice more. The batch's monthly
        # partitions are rewritten anyway, so pass all their runs through ``merge_spans`` instead.
        addresses, unfiltered_months = hourly_keys.select(
            address_columns
        ).distinct(), set(batch_months)

    def prune_months(months: Iterable[str]) -> set[str]:
        # Runs are partitioned by end month, so any later partition may hold an affected run.
        return {month for month in months if first_month and month >= first_month}

    def read_by_address(table: Table, months: set[str], how: str) -> DataFrame:
        return table.read(months - unfiltered_months, or_empty=spans.schema).join(
            addresses, address_columns, how
        )

    candidates = runs.read(unfiltered_months, or_empty=spans.schema), read_by_address(
        runs, prune_months(runs.partitions()), "left_semi"
    )
    with cached(bursts.merge_spans(union_batches(*candidates, spans))) as merged_runs:
        affected_runs = merged_runs.filter(isnull("requests"))
        hours_by_month = key_table.partitions_of(
            bursts.explode_runs_by_hour(affected_runs)
        )
        all_keys = union_batches(
            key_table.read(hours_by_month, or_empty=new_keys.schema), new_keys
        )
        months = prune_months([*batch_months, *hours_by_month])
        standalone_runs = merged_runs.filter(
            isnotnull("requests") & runs.partition_label().isin(months)
        )
        with cached(
            bursts.count_requests(affected_runs, all_keys, sum(hours_by_month.values()))
        ) as recounted_runs:
            updates = union_batches(standalone_runs, recounted_runs)
            for table, rows in (
                (runs, updates),
                (burst_table, updates.filter(col("requests") >= min_requests)),
            ):
                table.replace_partitions(
                    union_batches(read_by_address(table, months, "left_anti"), rows),
                    emptied=months,
                )
