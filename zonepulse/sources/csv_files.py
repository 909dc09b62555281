"""Read and write CSV in a dashboard-compatible format that round-trips without data loss."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from zonepulse.sources.storage import Storage, require_files

# Override Spark's defaults to follow RFC 4180: double quotes to escape them, preserve backslashes and whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Entries that a completed or interrupted CSV write leaves in its output directory.
_EXPORT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write one CSV file per task, each with a header, overwriting any previous export. Nulls become empty fields.

    Raises ``FileExistsError`` if the target contains anything else, so a wrong path cannot cause data loss.
    """
    storage = Storage(df.sparkSession, output_dir)
    existing_paths = (
        [output_dir]
        if storage.is_file(output_dir)
        else storage.matches(f"{output_dir}/*")
    )
    if unexpected := [
        path
        for path in existing_paths
        if not _EXPORT_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    ]:
        raise FileExistsError(
            f"{output_dir} is not an earlier export: it holds {unexpected[0]}"
        )
    df.write.options(**_CSV_OPTIONS).csv(output_dir, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, input_name: str = "CSV export"
) -> DataFrame:
    """Read the schema's columns by header name, ignoring order and case. Empty strings are read as null."""
    paths = require_files(spark, path, input_name)
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    header = [column.lower() for column in reader.csv(paths).columns]
    declared_fields = {field.name.lower(): field for field in schema}
    if missing_cols := [column for column in declared_fields if column not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    file_schema = StructType(
        [
            declared_fields.get(column, StructField(column, StringType()))
            for column in header
        ]
    )
    return reader.schema(file_schema).csv(paths).select(*schema.names)
