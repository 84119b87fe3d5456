"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix, each led by its own mark. A causal model sees the
suffix before the middle, so two neighbouring blocks of the marked text are exchanged. That happens in the
text's own buffer: reversing both blocks, then all of it, leaves them in the other order. The same rotation the
other way round gives back the text, byte by byte.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import WORD_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WORD_SPACE.encode())] = True

CUT = pa.struct([("text", pa.binary()), ("form", pa.string()), *((n, pa.int64()) for n in ("n", "prefix_chars", "middle_chars"))])


def unit_ends(text: bytes) -> np.ndarray:
    """Where each word ends, with the white space before it; white space at the very end is a unit of its own."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def exchange(block: np.ndarray, cut: int) -> None:
    """Put what lies before ``cut`` behind the rest, in place, by three reversals."""
    for part in (block[:cut], block[cut:], block):
        part[:] = part[::-1]


def rearranged(text: bytes, start: int, end: int, suffix_first: bool) -> bytes:
    """``text`` with its marks, the middle (from ``start`` to ``end``) last."""
    buffer = bytearray(text)
    for at, mark in ((end, SUFFIX), (start, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    whole, middle, suffix = np.frombuffer(buffer, np.uint8), start + len(PREFIX), end + len(PREFIX + MIDDLE)
    if suffix_first:
        exchange(whole, suffix)
    else:
        exchange(whole[middle:], suffix - middle)
    return bytes(buffer)


def restored_text(text: bytes, form: str | None) -> bytes:
    """The text from which :func:`rearranged` made ``text``."""
    if form not in ("psm", "spm"):
        return text
    buffer = bytearray(text)
    whole = np.frombuffer(buffer, np.uint8)
    if form == "spm":
        exchange(whole, text.index(PREFIX))
    else:
        suffix = text.index(SUFFIX)
        exchange(whole[suffix:], text.index(MIDDLE) - suffix)
    del whole  # a buffer in use cannot shrink
    middle = buffer.index(MIDDLE)
    suffix = buffer.index(SUFFIX, middle)
    for at, mark in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def with_middle_last(
    docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80
) -> DataFrame:
    """``docs`` with the rearranged text in ``text``, and how it was made.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix before the prefix.
    Which ones, and where they are cut, follows from ``seed`` and the id alone. ``form`` is ``spm`` (suffix, prefix,
    middle), ``psm`` or ``plain``: unchanged. Empty and NULL texts are plain and empty, and so are texts that hold a mark already
    plain. ``n`` counts the words (:func:`unit_ends`), ``prefix_chars`` and ``middle_chars`` are the sizes of those
    parts, NULL if plain. Every row is kept; a NULL id counts as an empty one, and rows that share an id share their draws.
    Columns named like an added one are replaced.
    """

    def cut(id: str, text: bytes) -> dict:
        ends = unit_ends(text)
        one, two, drawn, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{id}".encode()).digest()[:16])
        plain = {"text": text, "form": "plain", "n": len(ends), "prefix_chars": None, "middle_chars": None}
        if not text or drawn % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return plain
        start, end = (int(ends[k - 1]) if k else 0 for k in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
        data, spm = np.frombuffer(text, np.uint8), order % 100 < suffix_first
        sizes = {"prefix_chars": _characters(data[:start]), "middle_chars": _characters(data[start:end])}
        return {**plain, **sizes, "text": rearranged(text, start, end, spm), "form": "spm" if spm else "psm"}

    @F.arrow_udf("struct<text:binary,form:string,n:bigint,prefix_chars:bigint,middle_chars:bigint>")
    def cut_all(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([cut(i, t) for i, t in zip(ids.to_pylist(), texts.to_pylist())], CUT)

    made = cut_all(F.coalesce(F.col(id).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    added = [f.name for f in CUT if f.name != "text"]
    kept = [c for c in docs.columns if c != text and c not in added]
    found = docs.select(F.struct(*kept).alias("row"), made.alias("made")) if kept else docs.select(made.alias("made"))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], F.col("made.text").cast("string").alias(text), *[f"made.{c}" for c in added])


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text; NULL counts as empty."""

    @F.arrow_udf("binary")
    def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restored_text(t, f) for t, f in zip(texts.to_pylist(), forms.to_pylist())], pa.binary())

    return restore(F.coalesce(text, F.lit("")).cast("binary"), form).cast("string")
