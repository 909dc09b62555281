"""Parse fetched complaint pages (JSON arrays of requests) and filter them to noise and disorder complaints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from zonepulse.functions.clock import parse_timestamp_ntz
from zonepulse.functions.measures import zero_if_null
from zonepulse.functions.strict_json import parse_strict_json
from zonepulse.functions.text import has_keyword, matched_keywords
from zonepulse.operators.relational import with_parsed
from zonepulse.settings import COMPLAINT_KEYWORDS
from zonepulse.sources.schemas import REQUEST_FIELDS, TEXT, struct_of

PERIOD_SEPARATOR = "_to_"


def page_period() -> Column:
    """Format the page's requested period as ``START_to_END``."""
    return concat_ws(PERIOD_SEPARATOR, "start_date", "end_date")


def parse_pages(
    pages_df: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Add the period bounds and ``records``, which is null unless the body is one complete array of objects.

    Only ``fields`` are decoded; the rest of each record is validated and skipped.
    """
    parsed_body = parse_strict_json(
        "body", ArrayType(struct_of(**dict.fromkeys(fields, TEXT)))
    )
    return with_parsed(pages_df, "records", parsed_body).withColumns(
        {
            "records": when(forall("records", isnotnull), col("records")),
            "source_period": page_period(),
            "period_start": parse_timestamp_ntz("start_date"),
            "period_end": parse_timestamp_ntz("end_date"),
        }
    )


def parse_for_landing(
    pages_df: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Parse pages, retaining only unparseable bodies, so the result can be cached for both records and rejects."""
    return parse_pages(pages_df, fields).withColumn(
        "body", when(isnull("records"), col("body"))
    )


def _in_period(created_at: Column) -> Column:
    return (created_at >= col("period_start")) & (created_at < col("period_end"))


def get_unparseable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that could not be parsed into an array of records, with their raw bodies."""
    return parsed_df.filter(col("records").isNull()).select(
        "page_id", "source_period", "page_offset", "body"
    )


def explode_page_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with its ``position`` in the page."""
    page_cols = ("page_id", "source_period", "period_start", "period_end")
    exploded_df = parsed_df.select(
        *page_cols, posexplode("records").alias("position", "record")
    )
    return exploded_df.select(*page_cols, "position", "record.*")


def filter_by_keywords(
    records_df: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> DataFrame:
    """Keep records whose complaint type matches a keyword. Descriptors are not searched."""
    return records_df.filter(has_keyword("complaint_type", keywords))


def extract_valid_records(
    parsed_df: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> DataFrame:
    """Return keyword matches created within their page's period, adding ``created_at``. Does not deduplicate."""
    matched_df = filter_by_keywords(explode_page_records(parsed_df), keywords)
    timestamped_df = with_parsed(
        matched_df, "created_at", parse_timestamp_ntz("created_date")
    )
    return timestamped_df.filter(_in_period(col("created_at"))).drop(
        "period_start", "period_end"
    )


def validate_pages(
    pages_df: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> DataFrame:
    """Report each page's status and the number of records dropped by each check. Requires no shuffle."""
    matched_records = F.filter(
        "records", lambda record: has_keyword(record["complaint_type"], keywords)
    )
    timestamps = transform(
        matched_records, lambda record: parse_timestamp_ntz(record["created_date"])
    )
    parsed_df = with_parsed(
        parse_pages(pages_df, ["created_date", "complaint_type"]), "times", timestamps
    )

    record_count, matched_count, valid_date_count, in_period_count = (
        zero_if_null(array_size(array_col))
        for array_col in (
            "records",
            "times",
            array_compact("times"),
            F.filter("times", _in_period),
        )
    )
    status = (
        when(col("records").isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return parsed_df.select(
        "page_id",
        status.alias("status"),
        record_count.cast("bigint").alias("records"),
        (record_count - matched_count).cast("bigint").alias("other_type"),
        (matched_count - valid_date_count).cast("bigint").alias("bad_date"),
        (valid_date_count - in_period_count).cast("bigint").alias("out_of_period"),
        in_period_count.cast("bigint").alias("kept"),
    )


def summarize_keyword_matches(
    pages_df: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS
) -> DataFrame:
    """Report the keywords each complaint type matches and how many of its descriptors would match one."""
    return (
        explode_page_records(parse_pages(pages_df, ["complaint_type", "descriptor"]))
        .groupBy("complaint_type")
        .agg(
            count("*").alias("records"),
            count_if(has_keyword("descriptor", keywords)).alias("descriptor_matches"),
        )
        .select(
            "complaint_type",
            matched_keywords("complaint_type", keywords).alias("keywords"),
            has_keyword("complaint_type", keywords).alias("is_kept"),
            "records",
            "descriptor_matches",
        )
    )
