"""Value cleaning: escaped quotes and numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producers write a double quote inside commands and role lists as this marker.
QUOTE_MARKER = "!*!"


def restore_quotes(text: Column) -> Column:
    """Replace every quote marker with a double quote."""
    return F.replace(text, F.lit(QUOTE_MARKER), F.lit('"'))


def integer_or_null(text: Column, cast_to: str) -> Column:
    """'' gives 0, integer text its value, anything else null."""
    parsed = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(cast_to))
    return F.when(text == "", F.lit(0).cast(cast_to)).otherwise(parsed)


def unparsable(text: Column, parsed: Column) -> Column:
    """True when a non-empty numeric text did not parse."""
    return (text != "") & parsed.isNull()
