"""Exact token counts of texts, without building their tokens.

The vocabulary is compiled into a transducer whose transitions carry the number of tokens they
emit (:mod:`catalink.llm.segmenter`). Texts are cut into chunks that are read side by side. Each chunk maps entry
states to exit states and counts, and a parallel prefix scan composes these maps. Long texts therefore keep all
lanes busy like many short ones do.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.segmenter import segmenter
from catalink.llm.tables import text_parts


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of ``text`` under the piece vocabulary in ``model_file``: no begin, end or other added
    tokens, no truncation; the names of special tokens are ordinary text. NULL counts as empty: 0."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        machine = segmenter(model_file)
        return pa.array([n for part in text_parts(texts) for n in machine.count(part).tolist()], pa.int64())

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row is kept, repeated rows too; a NULL or empty text has 0 bytes and 0 tokens. Columns of
    these three names are replaced.
    """
    added = ("n_bytes", "n_tokens", "over_limit")
    kept = [docs[c] for c in docs.columns if c not in added]
    return docs.select(
        *kept,
        F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(docs[text], model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
