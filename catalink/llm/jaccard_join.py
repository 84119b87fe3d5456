"""Exact similarity join of texts on their five-word shingles.

Two texts are linked if their shingle sets have a Jaccard similarity of 0.75 or more. The overlaps of
all pairs form the product of the document-by-shingle matrix with its transpose. It is never formed as
a whole:

* Only a prefix of each set takes part: the quarter of its shingles that come first in one order for all
  documents. Linked sets must share some of these. Shingles that many documents hold come last in that
  order, so that common passages make no candidates.
* The product runs in blocks of shingles. Each block adds up the overlaps it sees, and the sums of all
  blocks decide: from the sizes of two sets follows how many prefix shingles they must share at least.
* Documents that share a shingle are first paired with one of them, the hub, and then, where that has not
  linked them, with some other hubs. Only what still lies in different components is paired in full. A group
  of near copies thus costs about as many pairs as it has documents, not their square.
* Documents that are alike but not linked could still make many pairs. Each has a bitmap of 1,024 bits in which every shingle
  of its set flips one. Two bitmaps differ in no more bits than the sets do in shingles, so that a pair whose bitmaps
  differ by more than linked sets of these sizes may is dropped where it arises.

Every remaining pair is compared in full, so the links are exact whatever the order holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.components import components
from catalink.llm.shingles import mixed, shingle_sets
from catalink.llm.tables import saved, text_parts

COMMON = 1 << 20  # shingles kept as common: 16 MB at most
FLUSH_DOCS = 12_000
BLOCK = 1_000_000  # prefix shingles
BROADCAST_IDS = 1_000_000  # 8 MB
LABELS = 1_000_000  # components looked up together
PAIRS_AT_ONCE = 1_000_000
MARKED = 200_000  # bitmaps looked up together: 26 MB
SHORT = 16  # documents of a list that are paired in full at once
PAIRS = "a long, b long, size_a int, size_b int, shared int"


def required(size_a, size_b):
    """The least overlap of two linked sets: 100 * overlap >= 75 * union."""
    return -(-3 * (size_a + size_b) // 7)


def prefix(size):
    """How many of its first shingles a set takes part with."""
    return size - -(-3 * size // 4) + 1


def required_in_prefix(size_a, size_b):
    """The least overlap of the prefixes of two linked sets. What they share beyond lies behind the end of the
    prefix that reaches further, so there is no more of it than either rest holds."""
    return required(size_a, size_b) - np.maximum(size_a - prefix(size_a), size_b - prefix(size_b))


def required_in_block(least, blocks: int):
    """Overlaps below this in one of ``blocks`` blocks need not be sent. A single block sees the whole overlap; of several,
    each is held to half of an even share of ``least``, and one that sends nothing may have seen one less than that."""
    return least if blocks == 1 else -(-least // (2 * blocks))


def bitmap(shingles: np.ndarray) -> bytes:
    """1,024 bits, each 1 if an odd number of ``shingles`` falls on it."""
    return np.packbits(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024) & 1).tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Ids and shingle sets, some documents at a time."""
    ids, at = batch.column(0).to_pylist(), 0
    for texts in text_parts(batch.column(1)):
        yield ids[at : at + len(texts)], shingle_sets(texts)
        at += len(texts)


def outlines(docs: DataFrame) -> DataFrame:
    """For each document (``id``, ``text``) its ``size``, a 128-bit ``print`` of its set and its ``bitmap``; and, in rows without an id,
    ``hashes`` and ``counts`` of shingles that three or more documents hold among some thousand read together."""
    schema = "id long, size int, print binary, bitmap binary, hashes binary, counts binary"

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def common() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            often = counts >= 3
            return rows([None], [None], [None], [None], [hashes[often].tobytes()], [counts[often].astype(np.int32).tobytes()])

        def rows(*columns) -> pa.RecordBatch:
            types = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "size", "print", "bitmap", "hashes", "counts"])

        for batch in batches:
            for ids, sets in _texts(batch):
                prints = [np.array([s.sum(), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes() for s in sets]
                yield rows(ids, [len(s) for s in sets], prints, [bitmap(s) for s in sets], [None] * len(ids), [None] * len(ids))
                held.extend(sets)
                if sum(map(len, held)) > 2_000_000:
                    yield common()
        if held:
            yield common()

    return docs.mapInArrow(outline, schema)


def common_shingles(outline: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of the most common shingles: never more than ``COMMON``.

    They only decide in which order shingles are tried. Counts are added up in blocks of hashes on the
    executors, and each keeps its share of the most common.
    """
    parts = 16

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, counts = np.frombuffer(h, np.uint64), np.frombuffer(n, np.int32)
                cuts = np.searchsorted(hashes, np.arange(parts + 1, dtype=object) * 2**64 // parts, "left") if len(hashes) else [0] * (parts + 1)
                out = [(k, hashes[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.int32(), pa.binary(), pa.binary()))], ["part", "hashes", "counts"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("hashes", np.uint64), ("counts", np.int32)))
        hashes, at = np.unique(hashes, return_inverse=True)
        counts = np.minimum(np.bincount(at, counts), 2**31 - 1).astype(np.int32)
        most = np.sort(np.argsort(-counts, kind="stable")[: COMMON // parts])
        return pd.DataFrame({"part": rows["part"][:1], "hashes": [hashes[most].tobytes()], "counts": [counts[most].tobytes()]})

    schema = "part int, hashes binary, counts binary"
    spreaded = outline.where("hashes IS NOT NULL").select("hashes", "counts").mapInArrow(spread, schema)
    found = sorted(spreaded.groupBy("part").applyInPandas(total, schema).collect())
    return tuple(np.frombuffer(b"".join(bytes(r[c]) for r in found), t) for c, t in ((1, np.uint64), (2, np.int32)))


def incidence(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], blocks: int) -> DataFrame:
    """The prefixes of all sets, cut into ``blocks`` of shingles.

    A row holds one block of some thousand documents: their ``ids`` and ``sizes``, and for each prefix shingle its
    ``hashes`` and, in ``owners``, the document's place among the ids. Of documents with equal sets read together,
    only the one of the smallest id takes part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = shared.value
        held: dict[bytes, tuple[int, int, np.ndarray]] = {}

        def first(s: np.ndarray) -> np.ndarray:
            n = prefix(len(s))
            if not len(known):
                return s[:n]
            at = np.minimum(np.searchsorted(known, s), len(known) - 1)
            times = np.where(known[at] == s, known_counts[at], 0)
            return s[np.argsort(times, kind="stable")[:n]]

        def flush() -> pa.RecordBatch:
            ids, sizes = (np.array([x[k] for x in held.values()], t) for k, t in ((0, np.int64), (1, np.int32)))
            prefixes = [x[2] for x in held.values()]
            hashes, owners = np.concatenate(prefixes), np.repeat(np.arange(len(ids), dtype=np.uint16), [len(p) for p in prefixes])
            held.clear()
            block = (hashes >> np.uint64(33)).astype(np.int64) % blocks
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            out = []
            for k in range(blocks):
                if len(here := order[ends[k] : ends[k + 1]]):
                    used, owner = np.unique(owners[here], return_inverse=True)
                    out.append((k, ids[used].tobytes(), sizes[used].tobytes(), hashes[here].tobytes(), owner.astype(np.uint16).tobytes()))
            types = (pa.int32(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["block", "ids", "sizes", "hashes", "owners"])

        for batch in batches:
            for ids, sets in _texts(batch):
                for i, s in zip(ids, sets):
                    if len(s):
                        key = np.array([s.sum(), mixed(s).sum()], np.uint64).tobytes()
                        if key not in held or held[key][0] > i:
                            held[key] = (i, len(s), first(s))
                if len(held) > FLUSH_DOCS:
                    yield flush()
        if held:
            yield flush()

    return docs.mapInArrow(cut, "block int, ids binary, sizes binary, hashes binary, owners binary")


def shared_lists(incidence: DataFrame) -> DataFrame:
    """Per block, the documents of every shingle that two or more hold: ``ids``, ascending, list after list, their
    ``sizes``, and the ``lengths`` of the lists."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in rows["hashes"]])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        lengths = np.diff(np.append(starts, len(order)))
        order = order[np.repeat(lengths > 1, lengths)]
        lengths = lengths[lengths > 1]
        del hashes
        owners = [np.frombuffer(o, np.uint16) for o in rows["owners"]]
        ids = np.concatenate([np.frombuffer(x, np.int64)[o] for x, o in zip(rows["ids"], owners)])[order]
        sizes = np.concatenate([np.frombuffer(x, np.int32)[o] for x, o in zip(rows["sizes"], owners)])[order]
        order = np.lexsort((ids, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)))
        return pd.DataFrame({"block": rows["block"][:1], "ids": [ids[order].tobytes()], "sizes": [sizes[order].tobytes()], "lengths": [lengths.astype(np.int32).tobytes()]})

    return incidence.groupBy("block").applyInPandas(gather, "block int, ids binary, sizes binary, lengths binary")


def _read_lists(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int32), np.frombuffer(row.lengths, np.int32)


def _summed(ids: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, blocks: int) -> pd.DataFrame:
    """Overlaps of the pairs of places ``a`` and ``b``, without pairs that their sizes alone keep apart, or that overlap too
    little in this block."""
    near = 4 * np.minimum(sizes[a], sizes[b]) >= 3 * np.maximum(sizes[a], sizes[b])
    a, b = a[near], b[near]
    docs, first, place = np.unique(ids, return_index=True, return_inverse=True)
    pairs, shared = np.unique(place[a] * len(docs) + place[b], return_counts=True)
    a, b = np.divmod(pairs, max(len(docs), 1))
    sizes = sizes[first].astype(np.int64)
    enough = shared >= required_in_block(required_in_prefix(sizes[a], sizes[b]), blocks)
    a, b, shared = a[enough], b[enough], shared[enough]
    return pd.DataFrame({"a": docs[a], "b": docs[b], "size_a": sizes[a], "size_b": sizes[b], "shared": shared.astype(np.int32)})


def labels(lists: DataFrame, found: DataFrame) -> DataFrame:
    """For each block, the ``ids`` in its lists that have a component, ascending, and their ``components``."""
    parts = found.count() // LABELS + 1

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = np.unique(np.frombuffer(row.ids, np.int64))
                yield pd.DataFrame([(k, row.block, ids[ids % parts == k].tobytes()) for k in range(parts)], columns=["part", "block", "ids"])

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known, out = known.sort_values("id"), []
        for row in asked.itertuples():
            mine = known[np.isin(known["id"].to_numpy(), np.frombuffer(row.ids, np.int64))]
            out.append((row.block, mine["id"].to_numpy(np.int64).tobytes(), mine["component"].to_numpy(np.int64).tobytes()))
        return pd.DataFrame(out, columns=["block", "ids", "components"])

    asked = lists.mapInPandas(ask, "part int, block int, ids binary")
    known = found.select(F.pmod("id", F.lit(parts)).cast("int").alias("part"), "id", "component")
    return asked.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(answer, "block int, ids binary, components binary")


def _hubs(ids: np.ndarray, lengths: np.ndarray, hubs: range) -> np.ndarray:
    """The ids of the hubs. In each list, the document of the smallest hash becomes one, for all lists that it is in;
    documents that are alike share most lists, and so their hubs."""
    starts, chosen = np.cumsum(lengths) - lengths, [ids[:0]]
    for seed in hubs if len(ids) else ():
        hashes = mixed(ids.view(np.uint64) * np.uint64(2 * seed + 1) + np.uint64(seed))
        chosen.append(np.unique(ids[hashes == np.repeat(np.minimum.reduceat(hashes, starts), lengths)]))
    return np.concatenate(chosen)


def _in_part(ids: np.ndarray, part: int, parts: int) -> np.ndarray:
    return mixed(ids.view(np.uint64)) % np.uint64(parts) == part


def _hub_pairs(ids: np.ndarray, lengths: np.ndarray, is_hub: np.ndarray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within a list that have a hub. A pair is in the part of its document that is no hub; of two hubs, in
    that of the second. So a hub of very many documents is paired with some of them at a time."""
    of = np.repeat(np.arange(len(lengths)), lengths)
    other = np.flatnonzero(_in_part(ids, part, parts))
    in_list = np.bincount(of[other], minlength=len(lengths))
    starts = np.cumsum(in_list) - in_list
    hub = np.flatnonzero(is_hub)
    others = in_list[of[hub]]
    a = np.repeat(hub, others)
    b = other[np.arange(len(a)) + np.repeat(starts[of[hub]] - np.cumsum(others) + others, others)]
    once = (a != b) & (~is_hub[b] | (a < b))
    a, b = a[once], b[once]
    return np.minimum(a, b), np.maximum(a, b)  # ids ascend within a list


def _all_pairs(ids: np.ndarray, lengths: np.ndarray, is_hub: np.ndarray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within a list, in the same parts as :func:`_hub_pairs`; a pair without a hub is in that of its first document."""
    starts = np.cumsum(lengths) - lengths
    mine = _in_part(ids, part, parts)
    first, second = [starts[:0]], [starts[:0]]
    for length in np.unique(lengths).tolist():
        lists_of = starts[lengths == length]
        for i in range(length - 1):  # document i of every such list with all after it
            own = (lists_of + i)[(mine | is_hub)[lists_of + i]]
            a, b = np.repeat(own, length - 1 - i), (own[:, None] + np.arange(1, length - i)).ravel()
            here = ~is_hub[a] | mine[b]
            first.append(a[here])
            second.append(b[here])
    return np.concatenate(first), np.concatenate(second)


def bitmaps(asked: DataFrame, outline: DataFrame, parts: int) -> DataFrame:
    """For each ``block`` the ``ids`` asked for, ascending, and their ``bitmaps``."""

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known, out = known.sort_values("id"), []
        for row in asked.itertuples():
            mine = known[np.isin(known["id"].to_numpy(), np.frombuffer(row.ids, np.int64))].drop_duplicates("id")
            out.append((row.block, mine["id"].to_numpy(np.int64).tobytes(), None, b"".join(mine["bitmap"])))
        return pd.DataFrame(out, columns=["block", "ids", "components", "bitmaps"])

    known = outline.select(F.pmod("id", F.lit(parts)).cast("int").alias("part"), "id", "bitmap")
    return asked.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(answer, "block int, ids binary, components binary, bitmaps binary")


def _alike(pairs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """``pairs`` without those whose bitmaps differ by more than linked sets do."""
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in answers["ids"]])
    bits = np.frombuffer(b"".join(answers["bitmaps"]), np.uint64).reshape(-1, 16)
    order, kept = np.argsort(ids), np.zeros(len(pairs), bool)
    for start in range(0, len(pairs), 100_000):
        part = pairs.iloc[start : start + 100_000]
        a, b = (bits[order[np.searchsorted(ids, part[c].to_numpy(), sorter=order)]] for c in "ab")
        size_a, size_b = part["size_a"].to_numpy(np.int64), part["size_b"].to_numpy(np.int64)
        kept[start : start + len(part)] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= size_a + size_b - 2 * required(size_a, size_b)
    return pairs[kept]


def overlaps(lists: DataFrame, outline: DataFrame, found: DataFrame | None, blocks: int, hubs: range | None = None) -> DataFrame:
    """Overlaps, by block, of documents that share a list and no component yet: in long lists of the ``hubs`` alone, if given.
    ``found``: ``id`` and ``component`` of the documents linked so far. ``outline``: ``id`` and ``bitmap`` of all; pairs that these keep apart
    are left out."""
    parts = outline.count() // MARKED + 1

    def pair(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        if not len(rows) or not len(rows["ids"].iloc[0]):
            return _summed(none, none, none, none, blocks)
        ids, sizes, lengths = _read_lists(rows.iloc[0])
        component = ids.copy()
        marked = answers[answers["components"].isna()]
        drop = (lambda found: _alike(found, marked)) if len(marked) else lambda found: found
        for row in answers[answers["components"].notna()].itertuples():
            known, label = np.frombuffer(row.ids, np.int64), np.frombuffer(row.components, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                component = np.where(known[at] == ids, label[at], component)
        starts = np.cumsum(lengths) - lengths
        apart = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
        kept = np.repeat(apart, lengths)
        ids, sizes, component, lengths = ids[kept], sizes[kept], component[kept], lengths[apart].astype(np.int64)
        long = lengths > (SHORT if hubs else np.inf)
        in_long = np.repeat(long, lengths)
        is_hub = np.isin(ids, _hubs(ids[in_long], lengths[long], hubs or range(0)))
        of_long, of_short = ((np.flatnonzero(x), ids[x], lengths[y], is_hub[x]) for x, y in ((in_long, long), (~in_long, ~long)))
        pairs = np.repeat(lengths, lengths)[in_long & is_hub].sum() + (lengths[~long] * (lengths[~long] - 1) // 2).sum()
        turns, out = int(pairs) // PAIRS_AT_ONCE + 1, []
        for turn in range(turns if len(ids) else 0):
            found = [[places[x] for x in pairing(*lists_of, turn, turns)] for pairing, (places, *lists_of) in ((_hub_pairs, of_long), (_all_pairs, of_short))]
            a, b = (np.concatenate(x) for x in zip(*found))
            between = component[a] != component[b]
            out.append(drop(_summed(ids, sizes, a[between], b[between], blocks)))
        return pd.concat(out) if out else _summed(none, none, none, none, blocks)

    def in_pairs(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The ids in the pairs of a block, by the part in which their bitmaps are."""
        ids = np.unique(pair(rows, answers)[["a", "b"]].to_numpy(np.int64))
        return pd.DataFrame([(k, rows["block"].iloc[0], ids[ids % parts == k].tobytes()) for k in range(parts if len(rows) else 0)], columns=["part", "block", "ids"])

    if found is None:
        answers = lists.select("block", "ids", F.lit(None).cast("binary").alias("components")).where("false")
    else:
        answers = saved(labels(lists, found), "labels")
    asked = lists.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(in_pairs, "part int, block int, ids binary")
    answers = answers.withColumn("bitmaps", F.lit(None).cast("binary")).unionByName(bitmaps(asked, outline, parts))
    return lists.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(pair, PAIRS)


def linked(docs: DataFrame, shared: DataFrame, blocks: int) -> DataFrame:
    """The pairs (``a``, ``b``) of ``shared`` that are linked. Sums over blocks rule most others out, and the sets of
    the rest are compared."""
    sums = shared.groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"), F.count("*").alias("sent"))
    rest = lambda n: F.ceil(3 * F.col(n) / 4) - 1  # what a set holds beyond its prefix
    least = F.ceil(3 * (F.col("size_a") + F.col("size_b")) / 7) - F.greatest(rest("size_a"), rest("size_b"))
    missing = (blocks - F.col("sent")) * (F.ceil(least / (2 * blocks)) - 1)
    pairs = saved(sums.where(F.col("shared") >= least - missing).select("a", "b"), "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if pairs.count() * 2 <= BROADCAST_IDS:
        ids = F.broadcast(ids)  # at most 8 bytes for each end of a pair

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:  # one function, so that a task needs one Python worker
        out = []
        for k in range(0, len(a), 50):
            for x, y in zip(shingle_sets(a.slice(k, 50).to_pylist()), shingle_sets(b.slice(k, 50).to_pylist())):
                out.append(len(np.intersect1d(x, y, assume_unique=True)) >= required(len(x), len(y)))
        return pa.array(out, pa.bool_())

    texts = docs.join(ids, "id", "left_semi")
    of_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(of_b, "b").join(of_a, "a")
    return both.where(similar("text_a", "text_b")).select("a", "b").distinct()


def with_components(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``n_shingles`` is the size of the row's shingle set; ``component_id`` the smallest id that links reach from it, its own
    included. A text without words, or a NULL one, has no shingles and no links. Rows that share an id count as one document
    for linking; rows without an id are linked with nothing, and their component is NULL.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    outline = saved(outlines(texts), "outlines")
    rows = outline.where("print IS NOT NULL").select("id", "size", "print")
    texts = texts.where("id IS NOT NULL")
    total = rows.agg(F.sum("size")).first()[0] or 0
    blocks = total // (4 * BLOCK) + 1
    lists = saved(shared_lists(incidence(texts, common_shingles(outline), blocks)), "lists")

    known = outline.where("print IS NOT NULL AND id IS NOT NULL")
    links = saved(linked(texts, overlaps(lists, known, None, blocks, range(1)), blocks), "near")
    for hubs in (range(1, 4), None):
        links = saved(links.union(linked(texts, overlaps(lists, known, components(links), blocks, hubs), blocks)), "near")

    # Equal sets are one class, named by its smallest id; links join classes.
    classes = rows.where("size > 0 AND id IS NOT NULL").groupBy("print", "size").agg(F.min("id").alias("class"), F.count("*").alias("n"))
    member = saved(rows.where("size > 0 AND id IS NOT NULL").join(classes.where("n > 1"), ["print", "size"]).select("id", "class").distinct(), "classes")
    joined = components(links.union(member.select(F.col("class").alias("a"), F.col("id").alias("b"))))
    return rows.join(joined, "id", "left").select(
        F.col("id").alias(id), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def deduplicated(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose id is the smallest of their component; rows without an id stay too."""
    others = with_components(docs, id, text).where(F.col("component_id") < F.col(id)).select(F.col(id).alias("_copy")).distinct()
    return docs.join(others, docs[id] == others["_copy"], "left_anti")
