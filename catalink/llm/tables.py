"""Reading the text tables, and small helpers that several operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from catalink.sources.storage import work_root

WORD_SPACE = " \t\n\x0b\f\r"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where this process found it, if it is not installed."""
    home, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])


def read_table(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The given columns of one stored table."""
    share_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(*columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps then start from files that every executor reaches, so a lost executor costs no
    earlier step, and nothing is computed twice.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def piece_model(folder: str | None = None) -> str:
    """Path of the piece vocabulary; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_parts(texts: pa.Array, characters: int = 500_000) -> Iterator[list[str]]:
    """The texts of a column, about so many bytes at a time; a longer text comes alone."""
    start = total = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if total and total + size > characters:
            yield texts.slice(start, i - start).to_pylist()
            start, total = i, 0
        total += size
    if start < len(texts):
        yield texts.slice(start).to_pylist()


def portions(texts: Sequence[str], characters: int = 2_000_000) -> Iterator[slice]:
    """Consecutive slices of about so many characters; a longer text gets a slice of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > characters:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
