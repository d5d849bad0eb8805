"""Case-insensitive label tests."""

from pyspark.sql import Column, functions as F


def equals_ignore_case(col: Column, label: str) -> Column:
    """``col`` equals ``label`` ignoring case; null is null (not a match)."""
    return F.lower(col) == F.lit(label.lower())


def matches_label(col: Column, label: str) -> Column:
    """Null-safe version of :func:`equals_ignore_case`: null gives false."""
    return F.coalesce(equals_ignore_case(col, label), F.lit(False))
