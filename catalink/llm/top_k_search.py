"""Exact search for the vectors with the highest inner products.

An inner product is the sum of a few local scores, one for each part of the dimensions. Three phases
find the best sums without ranking all of them:

1. From each list of local scores the highest entries are gathered, and their sums taken. The k-th highest
   sum over all vectors is a safe cutoff: no result scores less.
2. The cutoff goes out to all lists. A vector whose every local score is below the cutoff divided by the
   number of lists cannot reach it; all others are collected.
3. Of these the sums are resolved exactly, and the k highest of each query are kept.

Queries and vectors meet in blocks of bounded size, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import saved

LISTS = 4
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 2_048
AT_ONCE = 128  # queries; local scores of one block then take 64 MB


def whole_numbers(vectors: DataFrame, id: str, embedding: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(``scale`` * x) of every component, as 64-bit integers. Vectors that are NULL or hold a
    component that is NULL or not finite are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            whole = np.floor(np.where(np.isfinite(values), values, 0.0) * scale).astype(np.int64).tobytes()
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            starts = np.concatenate([[0], ends[:-1]]).astype(int) if len(ends) else ends
            good = (bad[ends] == bad[starts]) & lists.is_valid().to_numpy(zero_copy_only=False)
            out = [whole[a * 8 : b * 8] for a, b in zip(starts[good].tolist(), ends[good].tolist())]
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), pa.array(out, pa.binary())], ["id", "vector"])

    return vectors.select(F.col(id).cast("long"), F.col(embedding).cast("array<double>")).mapInArrow(convert, "id long, vector binary")


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(v, np.int64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _local_scores(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """For each part of the dimensions, the local scores of all queries (rows) with all vectors."""
    dims = min(vectors.shape[1], queries.shape[1])
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(dims, 1)
    exact = np.float64 if most < 2**53 else np.int64  # floating-point products are much faster, and exact up to there
    parts = np.array_split(np.arange(dims), LISTS)
    return [(queries[:, p].astype(exact) @ vectors[:, p].astype(exact).T).astype(np.int64) for p in parts]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest scores: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product of the vectors as whole numbers (:func:`whole_numbers`).

    A query does not find its own id. Ties go to the smaller id; fewer than ``k`` vectors are all returned. Shorter vectors
    count as filled up with zeros. Rows without an id take no part; of rows that repeat an id, each counts.
    """
    stored = saved(whole_numbers(vectors.where(F.col(id).isNotNull()), id, embedding, scale), "vectors")
    asked = saved(whole_numbers(queries.where(F.col(id).isNotNull()), id, embedding, scale), "queries")
    vector_blocks, query_blocks = stored.count() // VECTOR_BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("vector_block", "query_block")
    there = stored.select("*", block(vector_blocks).alias(keys[0]), every(query_blocks).alias(keys[1])).groupBy(*keys)
    gathered, found = "query_id long, score long", "query_id long, vec_id long, score long"

    def gather(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """Phase 1: the sums of the highest local scores."""
        ids, all_vectors, out = rows["id"].to_numpy(), _matrix(rows["vector"]), []
        for start in range(0, len(asking) if len(rows) else 0, AT_ONCE):
            part = asking.iloc[start : start + AT_ONCE]
            local = _local_scores(all_vectors, _matrix(part["vector"]))
            for i, query in enumerate(part["id"]):
                others = ids != query
                high = [np.argpartition(np.where(others, p[i], np.iinfo(np.int64).min), -min(k, len(ids)))[-k:] for p in local]
                high = np.unique(np.concatenate(high))
                sums = np.sort(sum(p[i, high[others[high]]] for p in local))[-k:]
                out.append(pd.DataFrame({"query_id": query, "score": sums}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "score": []}, dtype=np.int64)

    def resolve(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """Phases 2 and 3: vectors with a sufficient local score, and the highest of their sums."""
        ids, all_vectors, out = rows["id"].to_numpy(), _matrix(rows["vector"]), []
        for start in range(0, len(asking) if len(rows) else 0, AT_ONCE):
            part = asking.iloc[start : start + AT_ONCE]
            local = _local_scores(all_vectors, _matrix(part["vector"]))
            for i, (query, cutoff) in enumerate(zip(part["id"], part["cutoff"])):
                enough = ids != query
                if has_cutoff := not pd.isna(cutoff):
                    enough &= np.max([p[i] for p in local], axis=0) >= int(cutoff) // LISTS
                at = np.flatnonzero(enough)
                sums = sum(p[i, at] for p in local)
                if has_cutoff:
                    at, sums = at[sums >= int(cutoff)], sums[sums >= int(cutoff)]
                best = _best(sums, ids[at], k)
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": sums[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    asking = asked.dropDuplicates(["id"]).select("*", block(query_blocks).alias(keys[1]), every(vector_blocks).alias(keys[0]))
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    sums = there.cogroup(asking.groupBy(*keys)).applyInPandas(gather, gathered)
    cutoffs = saved(sums.withColumn("nth", nth).where(F.col("nth") == k).select("query_id", F.col("score").alias("cutoff")), "cutoffs")
    told = asking.join(cutoffs, asking["id"] == cutoffs["query_id"], "left").select(*keys, "id", "vector", F.col("cutoff").cast("string"))
    results = there.cogroup(told.groupBy(*keys)).applyInPandas(resolve, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
