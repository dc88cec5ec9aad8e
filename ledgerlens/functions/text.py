"""Text helpers for register keys and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, tabs included. Plain trim() only
# removes ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm_key(c: Column) -> Column:
    """Upper-case and strip a match key (invoice number, GSTIN, section)."""
    return F.upper(strip_ws(c))


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def dedupe_names(headers: Column) -> Column:
    """Name repeated headers 'A', 'A.1', 'A.2', ... by occurrence, as spreadsheet
    readers do, so every column of a file has a distinct name."""
    return F.transform(
        headers,
        lambda h, i: F.when(
            F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h)) > 0,
            F.concat(h, F.lit("."), F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h)).cast("string")),
        ).otherwise(h),
    )
