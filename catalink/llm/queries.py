"""The text operators applied to the stored tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm import fill_in_middle, jaccard_join, main_text, mixing, pieces, quality_rules, repeated_lines
from catalink.llm import reply_trees, secrets, source_audit, token_counts, top_k_search
from catalink.llm.tables import piece_model, read_table


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return token_counts.with_token_counts(docs, piece_model()).drop("text")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return pieces.encoded(docs, piece_model()).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "source")
    return quality_rules.with_verdicts(docs).drop("source")


#: A conversation whose texts are control strings of the template, added to the stored ones to show that they survive.
CONTROL_STRINGS = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation formatted for training, and digests of what reads back from it.

    ``turns_sha256`` digests role and text of every turn, ``loss_sha256`` the text under the loss mask.
    """
    turns = read_table(spark, root, "conversations", "conv_id", "turn", "role", "text")
    added = spark.createDataFrame(CONTROL_STRINGS, turns.schema)
    chats = reply_trees.formatted(reply_trees.linear_replies(turns.unionByName(added)))
    turns_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform("loss_spans", lambda s: reply_trees.unescaped(F.substring("formatted", s["start"], s["length"])))
    return (
        chats.withColumns({"turns": reply_trees.read_back(F.col("formatted")), "loss": F.array_join(loss, "")})
        .select(
            F.col("tree").alias("conv_id"),
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(turns_text, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: how many of each kind, and where they stand."""
    found = secrets.with_secrets(read_table(spark, root, "documents", "doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.with_main_text(read_table(spark, root, "pages", "page_id", "url", "html")).drop("html")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to train on, how often and in which order, so that small sources count for more."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "source")
    return mixing.mixed(docs, piece_model()).drop("text")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, on shingles of five words."""
    return jaccard_join.with_components(read_table(spark, root, "documents", "doc_id", "text"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings", "vec_id", "embedding")
    return top_k_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_middles_last(spark: SparkSession, root: str) -> DataFrame:
    """Every document prepared for learning to fill in its middle, as digests of that and of the text restored from it."""
    made = fill_in_middle.with_middle_last(read_table(spark, root, "documents", "doc_id", "text"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses because others hold them too, and a digest of what is left."""
    left = repeated_lines.without_repeated_lines(read_table(spark, root, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their use of words, from each other and from the whole language."""
    return source_audit.divergence(read_table(spark, root, "documents", "text", "lang", "source"))
