"""From raw documents to training data, in five stages.

Every stage takes the documents that the one before it left, and its result is written before the next
one reads it: an executor or a session that is lost costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm import jaccard_join, mixing, pieces, quality_rules, secrets
from catalink.llm.tables import piece_model, saved, share_package


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that are too short, repeat themselves or are nearly all boilerplate, and without
    the boilerplate lines of all others."""
    return quality_rules.passing(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.deduplicated(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With credentials in texts replaced by a mark."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as its source is to be used, once at least and twice at most, in the order of the mixture."""
    return mixing.mixed(docs, piece_model()).orderBy("position", "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts as piece ids."""
    return pieces.encoded(docs, piece_model()).drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("secrets", hide_secrets),
    ("source mixture", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents stored in ``root``."""
    share_package(spark)
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
