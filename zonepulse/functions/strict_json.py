"""Strict parsing of JSON response bodies."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from zonepulse.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_strict_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value matching the schema, returning null otherwise.

    On its own, ``from_json`` ignores trailing content, coerces a single object to an array and
    returns partial results for truncated input. Wrapping the input in an envelope turns each case
    into a parse error or a changed value count, while still parsing only once. The envelope ends
    with a random sentinel, so input that closes the envelope early is also rejected.
    """
    sentinel = uuid.uuid4().hex
    envelope = (
        StructType()
        .add("values", ArrayType(schema))
        .add("seal", StringType())
        .add("malformed", StringType())
    )
    wrapped = concat(
        lit('{"values":['), as_column(text), lit(f',null],"seal":"{sentinel}"}}')
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["malformed"].isNull()
            & (parsed["seal"] == sentinel)
            & (array_size(parsed["values"]) == 2)
        )
        return when(is_valid, get(parsed["values"], 0))

    return transform(array(from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)), unwrap)[
        0
    ]
