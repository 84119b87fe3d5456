"""How the sources of a corpus differ in their use of words.

Every language is judged on the terms that enough of its documents hold. They are found by refining prefixes: first the
documents that hold any term with the same four first bytes are counted, then only prefixes that enough documents hold are
extended to eight bytes, and at last to whole terms. Only terms that remain are counted by source.
Prefixes that go on travel as a bitmap of fixed size. Two may share a bit, which only lets a rare one be counted further.

The share of a term in a source is smoothed and a whole number of billionths; shares are compared term by term, with the whole
language and between any two sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.shingles import mixed, word_hashes
from catalink.llm.tables import saved, text_parts

LEVELS = (4, 8)  # bytes of a prefix
BITS = 27  # of a position in the bitmap: 16 MB
HELD = 1_000_000  # counts that a task holds before it sends them
CELLS = 4_000_000  # of the shares of some terms in all sources
SOURCES = 1_000  # compared with all others by one task
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _slots(prefixes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Places of prefixes in the bitmap. ``languages``: a hash of each one's language."""
    return (mixed(prefixes * np.uint64(0x9E3779B97F4A7C15) + languages) >> np.uint64(64 - BITS)).astype(np.int64)


def _share(n: str, total: str) -> Column:
    """1 + floor(10^9 * (n + 5) / (total + 5 * terms)); in decimals where the product needs more than 63 bits."""
    exact = f"CAST(1000000000 AS DECIMAL(10, 0)) * CAST({n} + 5 AS DECIMAL(18, 0)) div CAST({total} + 5 * terms AS DECIMAL(18, 0))"
    return F.expr(f"1 + CASE WHEN {n} < 9000000000 THEN 1000000000L * ({n} + 5) div ({total} + 5 * terms) ELSE {exact} END")


class _Portion:
    """The terms of some texts: where each starts, its text, and its first ``length`` bytes or, without a length, a hash of all."""

    def __init__(self, texts: list[str], before: int | None, length: int | None) -> None:
        raw = [t.encode() for t in texts]
        self.data = b" ".join([*raw, b" " * 8]).translate(LETTERS)
        self.codes = np.frombuffer(self.data, np.uint8)
        inside = self.codes != 32
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if inside[0]:
            self.starts = np.append(0, self.starts)
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        ends = np.cumsum([len(r) + 1 for r in raw])
        self.text = np.repeat(np.arange(len(raw)), np.diff(np.searchsorted(self.starts, ends), prepend=0))
        self.before = self.cut(before) if before else None
        self.keys = self.cut(length) if length else word_hashes([self.data.decode()])[0]

    def cut(self, length: int) -> np.ndarray:
        running, out = np.ones(len(self.starts), bool), np.zeros(len(self.starts), np.uint64)
        for k in range(length):
            code = self.codes[self.starts + k]
            running &= code != 32
            out = out << np.uint64(8) | np.where(running, code, 0).astype(np.uint64)
        return out

    def keep(self, these: np.ndarray) -> None:
        self.starts, self.ends, self.text, self.keys = (x[these] for x in (self.starts, self.ends, self.text, self.keys))

    def spelled(self, these: np.ndarray) -> pa.Array:
        """The terms at these places, written out."""
        lengths = self.ends[these] - self.starts[these]
        offsets = np.append(0, np.cumsum(lengths))
        letters = self.codes[np.arange(offsets[-1]) + np.repeat(self.starts[these] - offsets[:-1], lengths)]
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _portions(batches: Iterator[pa.RecordBatch], length: int | None, passed: tuple[int, np.ndarray] | None) -> Iterator[tuple[_Portion, np.ndarray, np.ndarray]]:
    """Terms whose prefix passed the level before, with the language and the group of each."""
    for batch in batches:
        languages, groups, at = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), 0
        for texts in text_parts(batch.column(2), 1_000_000):
            part = slice(at, at := at + len(texts))
            terms = _Portion(texts, passed[0] if passed else None, length)
            if passed:
                slots = _slots(terms.before, languages[part][terms.text])
                terms.keep((passed[1][slots >> 3] >> (slots & 7)) & 1 == 1)
            yield terms, languages[part][terms.text], groups[part][terms.text]


def _grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of equal keys: a row of each group, each row's group, and their sizes."""
    spread = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        spread = mixed(spread + key.astype(np.uint64) + np.uint64(1))
    return np.unique(spread, return_index=True, return_inverse=True, return_counts=True)[1:]


def _summed(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Rows of equal keys as one. Three columns are two keys and a count, five are three keys and two counts."""
    columns = [np.concatenate(x) for x in zip(*held)]
    keys, counts = columns[: len(columns) // 2 + 1], columns[len(columns) // 2 + 1 :]
    first, group, _ = _grouped(*keys)
    return *[k[first] for k in keys], *[np.bincount(group, n, len(first)).astype(np.int64) for n in counts]


def _condensed(held: list[tuple[np.ndarray, ...]]) -> bool:
    """Add up what is held once it is much; true if that leaves much."""
    if sum(len(h[0]) for h in held) > HELD:
        held[:] = [_summed(held)]
    return len(held) == 1 and len(held[0][0]) > HELD // 2


def _named_once(names: list[tuple[np.ndarray, pa.Array]]) -> tuple[np.ndarray, pa.Array]:
    """Each term once, by its number."""
    numbers, first = np.unique(np.concatenate([n for n, _ in names]), return_index=True)
    return numbers, pa.concat_arrays([t for _, t in names]).take(pa.array(first))


def _small(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches that take little memory on their way."""
    return (rows.slice(k, 50_000) for k in range(0, len(rows), 50_000))


def common_prefixes(docs: DataFrame, length: int, min_docs: int, passed: tuple[int, np.ndarray] | None) -> DataFrame:
    """The prefixes of ``length`` bytes that at least ``min_docs`` documents of a language hold, among those that ``passed`` (length and
    bitmap) at the level before: ``language``, ``prefix`` and its ``slot`` in the next bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(passed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            languages, prefixes, docs = _summed(held)
            held.clear()
            columns = (languages.view(np.int64), prefixes.view(np.int64), _slots(prefixes, languages), docs)
            return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["language", "prefix", "slot", "docs"])

        for terms, languages, _ in _portions(batches, length, shared.value):
            once = _grouped(terms.text, terms.keys)[0]
            first, _, n = _grouped(languages[once], terms.keys[once])
            held.append((languages[once[first]], terms.keys[once[first]], n))
            if _condensed(held):
                yield from _small(flush())
        if held:
            yield from _small(flush())

    counted = docs.mapInArrow(count, "language long, prefix long, slot long, docs long").groupBy("language", "prefix", "slot")
    return counted.agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)


def bitmap(slots: DataFrame) -> np.ndarray:
    """The bits at ``slot``, collected in pieces of 4,096 bytes: 4,096 of them at most."""
    pieces = slots.groupBy(F.expr("slot div 32768").alias("at")).agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).collect()
    found = np.zeros(2**BITS // 8, np.uint8)
    for row in pieces:
        found[row["at"] * 4096 : (row["at"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Terms and their counts, the latter for those that at least ``min_docs`` documents of a language hold.

    The first table has ``prefix`` (the term as a number) and ``term``; the second ``language``, ``group``, ``prefix``,
    ``n`` (occurrences in the group) and ``whole`` (in the language). ``docs`` has ``language``, ``group`` and ``text``, none NULL."""
    passed = None
    for length in LEVELS:
        passed = length, bitmap(common_prefixes(docs, length, min_docs, passed))
    shared = docs.sparkSession.sparkContext.broadcast(passed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        names: list[tuple[np.ndarray, pa.Array]] = []

        def flush() -> pa.RecordBatch:
            """The counts; each term is written out in one of its rows."""
            columns = [c.view(np.int64) for c in _summed(held)]
            named = np.full(len(columns[2]), -1)
            rows = np.unique(columns[2].view(np.uint64), return_index=True)[1]
            named[rows] = np.arange(len(rows))  # both in the order of their numbers
            terms = _named_once(names)[1].take(pa.array(named, mask=named < 0))
            held.clear()
            names.clear()
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), terms], ["language", "group", "prefix", "docs", "n", "term"])

        for terms, languages, groups in _portions(batches, None, shared.value):
            once, _, n = _grouped(terms.text, terms.keys)
            first, at, docs = _grouped(groups[once], terms.keys[once])
            n, first = np.bincount(at, n, len(first)).astype(np.int64), once[first]
            held.append((languages[first], groups[first], terms.keys[first], docs, n))
            numbers, each = np.unique(terms.keys[first], return_index=True)
            names.append((numbers, terms.spelled(first[each])))
            if sum(len(n) for n, _ in names) > HELD:
                names[:] = [_named_once(names)]
            if _condensed(held):
                yield from _small(flush())
        if held:
            yield from _small(flush())

    counted = saved(docs.mapInArrow(count, "language long, group long, prefix long, docs long, n long, term string"), "term-counts")
    whole = counted.groupBy("language", "prefix").agg(F.sum("docs").alias("docs"), F.sum("n").alias("whole")).where(F.col("docs") >= min_docs)
    counts = counted.groupBy("language", "group", "prefix").agg(F.sum("n").alias("n")).join(whole.drop("docs"), ["language", "prefix"])
    names = counted.where("term IS NOT NULL").select("prefix", "term").distinct()
    return names, saved(counts, "common-terms")


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``language``, ``group``, ``item`` (the name of another source of the language) and ``value``, the sum of the differences of their shares.

    Terms meet in blocks, each a matrix of terms by sources. ``shares`` has the ``share`` of each term (``prefix``) in the groups that use it,
    ``sources`` the ``unseen`` share of all others.
    """
    placed = saved(sources.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("source")) - 1), "places")
    many, terms = placed.agg(F.max("place"), F.max("terms")).first()
    many = (many or 0) + 1
    blocks, parts = (terms or 0) * many // CELLS + 1, many // SOURCES + 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    keys = ["language", "block", "part"]
    sides = placed.select("language", "group", "source", "place", "unseen", every(blocks, "block")).select("*", every(parts, "part"))
    cells = shares.join(placed.select("group", F.col("place").alias("at")), "group")
    cells = cells.select("language", "prefix", "at", "share", F.pmod("prefix", F.lit(blocks)).cast("int").alias("block"), every(parts, "part"))

    def compare(cells: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
        sides = sides.sort_values("place")
        row, terms = pd.factorize(cells["prefix"])
        shares = np.tile(sides["unseen"].to_numpy(np.int64)[:, None], len(terms))
        shares[cells["at"], row] = cells["share"]
        own = np.flatnonzero(sides["place"] % parts == sides["part"].iloc[0]) if len(terms) else []
        names, out = sides["source"].to_numpy(), []
        for i in own:
            others = np.arange(len(names)) != i
            values = np.abs(shares[others] - shares[i]).sum(axis=1)
            out.append(pd.DataFrame({"language": sides["language"].iloc[0], "group": sides["group"].iloc[i], "item": names[others], "value": values}))
        return pd.concat(out) if out else pd.DataFrame(columns=["language", "group", "item", "value"])

    compared = cells.groupBy(*keys).cogroup(sides.where("unseen IS NOT NULL").groupBy(*keys)).applyInPandas(compare, "language long, group long, item string, value long")
    none = sources.where("terms = 0")  # nothing to compare: no source differs from another
    others = none.select("language", F.col("source").alias("item"))
    equal = none.join(others, "language").where("source <> item").select("language", "group", "item", F.lit(0).cast("bigint").alias("value"))
    return compared.groupBy("language", "group", "item").agg(F.sum("value").alias("value")).unionByName(equal)


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, most: int = 50) -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with every other one of its language, the most different first. Part ``term`` lists up to ``most``
    terms that the source uses more than its whole language does. Ranks follow ``value``, ties ``item``.

    Terms are runs of letters A-Z and of characters beyond ASCII, in lower case as far as A-Z goes. NULL texts, languages and sources
    count as empty ones. Every row is a document, repeated rows too. A language without common terms has only pairs, of value 0; an
    empty table gives an empty result. Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    numbers = F.xxhash64("lang").alias("language"), F.xxhash64("lang", "source").alias("group")
    names, counts = term_counts(docs.select(*numbers, "text"), min_docs)
    languages = counts.groupBy("language", "prefix").agg(F.max("whole").alias("n")).groupBy("language").agg(F.count("*").alias("terms"), F.sum("n").alias("whole_total"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    sources = docs.select(*numbers, "lang", "source").distinct().join(languages, "language", "left").join(totals, "group", "left").fillna(0)
    sources = saved(sources.withColumn("unseen", F.when(F.col("terms") > 0, _share("0", "total"))), "sources")
    shares = counts.join(sources.select("group", "terms", "total", "whole_total"), "group")
    shares = shares.select("language", "group", "prefix", _share("n", "total").alias("share"), _share("whole", "whole_total").alias("usual"))

    first = Window.partitionBy("group").orderBy(F.desc("value"))
    terms = shares.where("share > usual").select("group", "prefix", (F.col("share") - F.col("usual")).alias("value"))
    terms = terms.withColumn("rank", F.rank().over(first)).where(F.col("rank") <= most).join(names, "prefix")  # ties are all there yet
    terms = terms.select("group", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    pairs = source_distances(shares, sources).select("group", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("group", "part").orderBy(F.desc("value"), "item"))
    ranked = pairs.unionByName(terms).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most))
    return ranked.join(sources.select("group", "lang", F.col("source")), "group").select("lang", "source", "part", "item", "value", "rank")
