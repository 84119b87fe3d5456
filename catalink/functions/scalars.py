"""Scalar column expressions shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as an unrounded double; NULL when ``whole`` is 0.

    Divides before multiplying, and uses ``try_divide`` so an empty catalog gives
    NULL instead of failing under ANSI mode.
    """
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def string_bytes(column: Column) -> Column:
    """Stored size in bytes of a string column, 0 for NULL."""
    return F.coalesce(F.octet_length(column), F.lit(0))
