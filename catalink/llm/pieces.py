"""Encoding texts into piece ids, and decoding them.

Segmentation is a best-path search: pieces are edges between positions, and neighbouring pieces
that cannot stand together weigh minus infinity. A chunk of text turns into a transfer between
its boundary states. Since a merge-based vocabulary leaves exactly one possible way from each entry
state, every row of that matrix has a single finite entry, and the product of two matrices is the
composition of their rows. Rows are worked out only for states in which the chunk before can leave. A
parallel scan multiplies the matrices, and the best path is then followed backwards in every chunk by itself (:meth:`catalink.llm.segmenter.Segmenter.encode`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from catalink.llm.segmenter import segmenter
from catalink.llm.tables import text_parts


def _lists(ids: np.ndarray = np.zeros(0, np.int32), counts: np.ndarray = np.zeros(0, np.int64)) -> pa.ListArray:
    """Sequences of ids, given one after another, as an array of lists."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of ``text``, as an array; empty for a NULL or empty text."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        found = [_lists(*segmenter(model_file).encode(part)) for part in text_parts(texts)]
        return pa.concat_arrays([_lists(), *found])

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids; empty for NULL or no ids. ``▁`` in a text comes back as a blank,
    since the vocabulary writes both alike."""

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        parts = [arrays.slice(k, 500) for k in range(0, len(arrays), 500)]
        decoded = [segmenter(model_file).decode(p.flatten().to_numpy(zero_copy_only=False), p.value_lengths().to_numpy()) for p in parts]
        return pa.array([text for part in decoded for text in part], pa.string())

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def encoded(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``restored``: whether decoding gives the text again.

    Every row is kept, repeated rows too; a NULL text becomes an empty one. Columns of these
    three names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "restored", text)]
    source = docs.select(*kept, F.coalesce(docs[text], F.lit("")).alias(text))
    schema = StructType([*source.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()), StructField("restored", BooleanType())])

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_parts(batch.column(len(kept))):  # small results, so that no batch is held twice
                ids, counts = segmenter(model_file).encode(part)
                restored = [a == b.replace("▁", " ") for a, b in zip(segmenter(model_file).decode(ids, counts), part)]
                added = [_lists(ids, counts), pa.array(counts, pa.int64()), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(part)).columns, *added], schema.names)
                at += len(part)

    return source.mapInArrow(both_ways, schema)
