"""Maintain one current row per complaint, initialized from landed periods and updated from fetched pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from zonepulse.operators.complaints import VERSION_FIELDS, get_latest_versions
from zonepulse.operators.pages import extract_valid_records, parse_pages
from zonepulse.settings import COMPLAINT_KEYWORDS
from zonepulse.sources.schemas import INTEGER, REQUEST_FIELDS, struct_of
from zonepulse.sources.upserts import upsert
from zonepulse.sources.warehouse import Warehouse

# A row's position in the fetched pages. Both are null for landed rows, so page records take precedence.
_PAGE_POSITION_COLUMNS = ("page_id", "position")


def initialize_requests(complaints: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the table from landed complaints, deduplicating across overlapping periods."""
    null_position = {
        "page_id": lit(None).cast("bigint"),
        "position": lit(None).cast("int"),
    }
    table = warehouse.current_requests
    table.replace(
        table.grouped(get_latest_versions(complaints).withColumns(null_position))
    )


def merge_request_pages(
    pages: DataFrame, warehouse: Warehouse, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> None:
    """Upsert requests from pages that have not been merged yet, keeping the last record delivered per key.

    Page IDs are written first, but count as merged only once the table commits that merge number.
    An interrupted merge therefore leaves the table unchanged and is safe to retry.
    """
    table = warehouse.current_requests
    merged_pages = warehouse.merged_pages
    merge_no = table.notes().get("merges", 0)
    committed_pages = merged_pages.read(
        [str(i) for i in range(merge_no)], or_empty=struct_of(page_id=INTEGER)
    )
    new_pages = pages.join(committed_pages.select("page_id"), "page_id", "left_anti")
    new_page_ids = new_pages.select("page_id", lit(str(merge_no)).alias("merge_no"))
    if not merged_pages.replace_partitions(new_page_ids, emptied=[str(merge_no)]):
        return
    records = extract_valid_records(parse_pages(new_pages), keywords).filter(
        col("unique_key").isNotNull()
    )
    changes = _deduplicate_deliveries(records.withColumn("versions", lit(1)))
    upsert(
        table,
        changes,
        ["unique_key"],
        lambda df: table.grouped(_deduplicate_deliveries(df)),
        {"merges": merge_no + 1},
    )


def current_requests(warehouse: Warehouse) -> DataFrame:
    """Return the stored requests with the latest record's ``origin`` and the number of ``versions`` seen."""
    origin = when(col("page_id").isNull(), "landed").otherwise("page")
    return warehouse.current_requests.read().select(
        *REQUEST_FIELDS, origin.alias("origin"), "versions"
    )


def _deduplicate_deliveries(df: DataFrame) -> DataFrame:
    latest = max_by(
        struct(*VERSION_FIELDS, *_PAGE_POSITION_COLUMNS),
        struct(*_PAGE_POSITION_COLUMNS),
    )
    grouped = df.groupBy("unique_key").agg(
        latest.alias("latest"), F.sum("versions").alias("versions")
    )
    return grouped.select("unique_key", "latest.*", "versions")
