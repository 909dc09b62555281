"""Validation and ingestion of fetched complaint pages and weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import pages, payloads
from zonepulse.plans import ingest, requests
from zonepulse.queries.hourly import CREATED_AT_SQL, WALL_CLOCK_SQL
from zonepulse.sources.feeds import Feeds
from zonepulse.sources.schemas import REQUEST_FIELDS, WEATHER_ARRAYS
from zonepulse.sources.warehouse import Warehouse

REQUEST_COLUMNS_SQL = ", ".join(REQUEST_FIELDS)
HAS_KEYWORD_SQL = (
    "(regexp_matches(upper({0}), 'NOISE|DISORDERLY|ASSAULT|LOUD MUSIC') IS TRUE)"
)

PARSED_PAGES_SQL = """
SELECT * EXCLUDE (elements),
       CASE WHEN len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0 THEN elements END AS elements
FROM (
    SELECT page_id, start_date, end_date,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN try_cast(body AS JSON) -> '$[*]' END AS elements
    FROM complaint_pages
)
"""

PAGE_RECORDS_SQL = f"""
SELECT *, CASE WHEN NOT {HAS_KEYWORD_SQL.format("complaint_type")} THEN 'other_type'
               WHEN {CREATED_AT_SQL} IS NULL THEN 'bad_date'
               WHEN {CREATED_AT_SQL} >= {WALL_CLOCK_SQL.format("start_date")}
                AND {CREATED_AT_SQL} < {WALL_CLOCK_SQL.format("end_date")} THEN 'kept'
               ELSE 'out_of_period' END AS outcome
FROM (
    SELECT page_id, start_date, end_date, place,
           {", ".join(f"record ->> '{name}' AS {name}" for name in REQUEST_FIELDS)}
    FROM (
        SELECT page_id, start_date, end_date, unnest(elements) AS record, generate_subscripts(elements, 1) AS place
        FROM ({PARSED_PAGES_SQL})
    )
)
"""


def check_complaint_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched page's parse status, kept record count and dropped record counts by reason."""
    return pages.validate_pages(Feeds(spark, data_dir).complaint_pages())


CHECK_COMPLAINT_PAGES_SQL = f"""
SELECT page_id, CASE WHEN size IS NULL THEN 'unreadable' WHEN size = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(outcome) AS records, count(*) FILTER (outcome = 'other_type') AS other_type,
       count(*) FILTER (outcome = 'bad_date') AS bad_date, count(*) FILTER (outcome = 'out_of_period') AS out_of_period,
       count(*) FILTER (outcome = 'kept') AS kept
FROM (SELECT page_id, len(elements) AS size FROM ({PARSED_PAGES_SQL})) LEFT JOIN ({PAGE_RECORDS_SQL}) USING (page_id)
GROUP BY page_id, size
"""


def complaint_keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which complaint types pass the keyword filter, and count descriptor matches per type."""
    return pages.summarize_keyword_matches(Feeds(spark, data_dir).complaint_pages())


COMPLAINT_KEYWORD_YIELD_SQL = f"""
SELECT complaint_type,
       coalesce(array_to_string(list_filter(
           ['NOISE', 'DISORDERLY', 'ASSAULT', 'LOUD MUSIC'], lambda word: contains(upper(complaint_type), word)
       ), ','), '') AS keywords,
       keywords <> '' AS is_kept, records, descriptor_matches
FROM (
    SELECT complaint_type, count(*) AS records,
           count(*) FILTER ({HAS_KEYWORD_SQL.format("descriptor")}) AS descriptor_matches
    FROM ({PAGE_RECORDS_SQL}) GROUP BY complaint_type
)
"""


def ingest_complaint_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest noise and disorder requests from all fetched pages and return the raw complaints table."""
    warehouse = Warehouse.scratch(spark)
    ingest.land_complaint_pages(Feeds(spark, data_dir).complaint_pages(), warehouse)
    return warehouse.raw_complaints.read()


INGEST_COMPLAINT_PAGES_SQL = f"""
SELECT {REQUEST_COLUMNS_SQL}, start_date || '_to_' || end_date AS source_period
FROM ({PAGE_RECORDS_SQL}) WHERE outcome = 'kept'
"""


def upsert_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched pages into the landed complaints and return the latest record for each request."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    requests.initialize_requests(feeds.complaints(), warehouse)
    requests.merge_request_pages(feeds.complaint_pages(), warehouse)
    return requests.current_requests(warehouse)


LATEST_VERSION_FIRST_SQL = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("source_period", "closed_date", *REQUEST_FIELDS)
)

UPSERT_COMPLAINTS_SQL = f"""
SELECT {REQUEST_COLUMNS_SQL}, origin, count(*) OVER (PARTITION BY unique_key) AS versions
FROM (
    SELECT *, 'landed' AS origin FROM complaints
    UNION ALL BY NAME
    SELECT *, 'page' AS origin FROM ({PAGE_RECORDS_SQL}) WHERE outcome = 'kept' AND unique_key IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY unique_key ORDER BY page_id DESC NULLS LAST, place DESC, {LATEST_VERSION_FIRST_SQL}
) = 1
"""

CHECKED_PAYLOADS_SQL = f"""
SELECT *, CASE
    WHEN (strftime(try_cast(start_date AS DATE), '%Y-%m-%d') = start_date
          AND strftime(try_cast(end_date AS DATE), '%Y-%m-%d') = end_date) IS NOT TRUE THEN 'bad_period'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN lengths[1] = 0 THEN 'no_data'
    WHEN list_min(lengths) < list_max(lengths) THEN 'uneven'
    WHEN len(list_filter(times, lambda t: t IS NOT NULL AND {WALL_CLOCK_SQL.format("t")} IS NULL))
       + len(list_filter(temperatures || rain || snow,
                         lambda v: json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')))
       + len(list_filter(codes, lambda v: json_type(v) NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) > 0 THEN 'bad_value'
    ELSE 'ok' END AS status
FROM (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document, document ->> '$.hourly.time[*]' AS times,
           document -> '$.hourly.temperature_2m[*]' AS temperatures, document -> '$.hourly.precipitation[*]' AS rain,
           document -> '$.hourly.snowfall[*]' AS snow, document -> '$.hourly.weathercode[*]' AS codes,
           [len(times), len(temperatures), len(rain), len(snow), len(codes)]::INT[] AS lengths
    FROM weather_payloads
)
"""

PAYLOAD_READINGS_SQL = f"""
SELECT payload_id, fetched_at, start_date || '_' || end_date AS source_period,
       (generate_subscripts(times, 1) - 1)::INT AS reading_index, unnest(times)::TIMESTAMP AS time,
       unnest(temperatures)::DOUBLE AS temperature_2m, unnest(rain)::DOUBLE AS precipitation,
       unnest(snow)::DOUBLE AS snowfall, unnest(codes)::BIGINT AS weathercode
FROM ({CHECKED_PAYLOADS_SQL}) WHERE status = 'ok'
"""


def check_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched weather response and report its rejection reason, if any."""
    validated_df = payloads.validate_payloads(Feeds(spark, data_dir).weather_payloads())
    return validated_df.select(
        "payload_id", "status", "time_count", "shortest", "longest"
    )


CHECK_WEATHER_PAYLOADS_SQL = f"""
SELECT payload_id, status, sizes[1] AS time_count, list_min(sizes) AS shortest, list_max(sizes) AS longest
FROM (
    SELECT *, CASE WHEN status NOT IN ('bad_period', 'unreadable') THEN lengths END AS sizes
    FROM ({CHECKED_PAYLOADS_SQL})
)
"""


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each period's latest valid response as hourly rows and return the raw weather table."""
    warehouse = Warehouse.scratch(spark)
    ingest.land_weather_payloads(Feeds(spark, data_dir).weather_payloads(), warehouse)
    return warehouse.raw_weather.read().select(
        "source_period", "reading_index", *WEATHER_ARRAYS
    )


INGEST_WEATHER_PAYLOADS_SQL = f"""
SELECT * EXCLUDE (payload_id, fetched_at) FROM ({PAYLOAD_READINGS_SQL})
QUALIFY rank() OVER (PARTITION BY source_period ORDER BY fetched_at DESC, payload_id DESC) = 1
"""
