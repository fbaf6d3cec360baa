"""String formatting for numbers and records."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def double_text(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip: ``200.0``, ``19.95``, ``1.25E7``, ``5.0E-4``, ``NaN``.

    Casting to string uses this format, but before Java 19 it emits extra digits for some very large and very
    small values (``1.9999999999999998E23`` for ``2.0E23``). In those ranges, lower precisions are tried first.
    """
    magnitude = F.abs(value)
    may_have_extra_digits = ((magnitude > 0) & (magnitude < 1e-3)) | (
        (magnitude > 1e15) & (magnitude < float("inf"))
    )
    shorter_formats = ("%.14E", "%.15E")
    round_trip_formats = [
        F.when(F.format_string(fmt, value).try_cast("double") == value, fmt)
        for fmt in shorter_formats
    ]
    scientific = F.printf(F.coalesce(*round_trip_formats, F.lit("%.16E")), value)
    trimmed = F.regexp_replace(scientific, r"(\.\d+?)0*E\+?(-?)0*(\d)", "$1E$2$3")
    return F.when(may_have_extra_digits, trimmed).otherwise(value.cast("string"))


def coalesce_null_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_TEXT))


def join_fields(*fields: Column, separator: str = ",") -> Column:
    """Concatenate fields with a separator and no quoting. Nulls are written as ``null`` instead of being skipped."""
    return F.concat_ws(
        separator, *[coalesce_null_text(field.cast("string")) for field in fields]
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
