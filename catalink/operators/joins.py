"""Join building blocks used by every catalog operator.

Two rules keep the joins healthy at any size:

* Rows whose join key is NULL can never match, so they are split off before the
  join instead of being hashed into one shuffle partition together.
* A side is broadcast only after a bounded probe has proven it small; beyond
  the bound the join is left to a shuffle, where adaptive execution can still
  split a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.scalars import string_bytes

# Largest side, in rows and in payload bytes, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            sizes.append(string_bytes(F.col(field.name)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total


def fits_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of payload.

    The probe reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the input is.
    """
    probe = (
        df.limit(max_rows + 1)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes"))
        .first()
    )
    rows = probe["rows"]
    size = probe["bytes"] or 0
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Mark ``df`` for a broadcast join when the size probe proves it small.

    Otherwise ``df`` is returned unchanged and the join shuffles both sides.
    """
    if fits_broadcast(df, max_rows, max_bytes):
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class ProbedTable:
    """A table whose broadcast size was probed once.

    Frames derived from it by filters, projections or aggregates keyed on one
    of its columns have no more rows than the table itself and narrow rows, so
    the single probe bounds all of them.
    """

    df: DataFrame
    small: bool

    @classmethod
    def probe(cls, df: DataFrame) -> ProbedTable:
        return cls(df, fits_broadcast(df))

    def side(self, derived: DataFrame) -> DataFrame:
        """``derived`` marked for broadcast when the probe proved the table small."""
        return F.broadcast(derived) if self.small else derived


def keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` can take part in an equi-join."""
    return df.where(F.col(key).isNotNull())


def unkeyed(df: DataFrame, key: str) -> DataFrame:
    """Rows whose NULL ``key`` matches nothing, handled outside the join."""
    return df.where(F.col(key).isNull())


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key``.

    The aggregate combines repeats map-side before its shuffle, so a hot key
    leaves every map task as a single row, and its output is already hash
    partitioned on ``key`` for the join that follows.
    """
    return keyed(df.select(key), key).distinct()
