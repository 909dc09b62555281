"""Case-insensitive matching of complaint types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, upper, when

from zonepulse.functions.columns import ColumnOrName, any_of


def has_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return true if the text contains any keyword, ignoring case; false for null text."""
    return coalesce(
        any_of(upper(text).contains(keyword.upper()) for keyword in keywords),
        lit(False),
    )


def matched_keywords(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the keywords found in the text, comma-separated in the given order."""
    return concat_ws(
        ",", *(when(has_keyword(text, [keyword]), keyword) for keyword in keywords)
    )
