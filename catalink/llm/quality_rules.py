"""Rules that reject documents of low quality.

Each text is measured by itself: its words, symbols, repeated lines and repeated three-word windows.
Across documents, a line that many documents of one host share is boilerplate. Exact copies of one
document share all their lines and are no boilerplate: they count as one. A document that is nearly
all boilerplate is depleted, and rejected; others are passed on without their boilerplate lines.

Everything is a built-in expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import WORD_SPACE

BREAK = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"


def _words(text):
    inner = F.btrim(text, F.lit(WORD_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BREAK))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text:

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines that hold a word and equal an earlier line; ``n_repeat_words``, words within
    three-word windows that the text holds twice or more, the first time included.
    A NULL or empty text has no words: all are 0. Columns of these names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c not in names]
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(
        *kept,
        _words(whole).alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WORD_SPACE)) != "").alias("_lines"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
    )
    # A window is its hash in the high bits and its position in the low ones: sorting puts equal windows side by side.
    measured = measured.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(
            "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) ->"
            " shiftleft(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), length(bin(size(_words)))) | i))"
        ).alias("_windows"),
        F.expr("shiftleft(1L, length(bin(size(_words)))) - 1").alias("_place"),
    )
    measured = measured.select(
        *kept,
        *names[:4],
        F.expr(
            "sort_array(transform(filter(_windows, (w, i) -> (w ^ get(_windows, i + 1)) BETWEEN 0 AND _place"
            " OR (w ^ get(_windows, i - 1)) BETWEEN 0 AND _place), w -> w & _place))"
        ).alias("_repeated"),
    )
    return measured.select(
        *kept,
        *names[:4],
        F.expr(
            "aggregate(transform(_repeated, (p, i) -> least(3L, coalesce(get(_repeated, i + 1) - p, 3L))), 0L, (a, b) -> a + b)"
        ).alias("n_repeat_words"),
    )


def _line_hash(line, host):
    """Of a line of one host, compared in lower case, with digits as 0 and white space as one blank."""
    plain = F.translate(F.lower(line), "123456789", "0" * 9)
    return F.xxhash64(host, F.regexp_replace(F.btrim(plain, F.lit(WORD_SPACE)), BREAK, " "))


def _host(host: str):
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def boilerplate(docs: DataFrame, id: str, text: str, host: str, least: int = 20) -> DataFrame:
    """Per document id, the hashes of its lines that are boilerplate of its host, ``_common``, and the words in
    them, ``_common_words``.

    A line is boilerplate if it holds a word and more than ``least`` documents of the host hold it, however
    large the host is; those with all lines equal count once. Documents without such lines are left out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    line = lambda x: F.struct(_line_hash(x, _host(host)).alias("_hash"), F.size(_words(x)).alias("_words"))
    lines = docs.select(F.col(id).alias("_id"), F.transform(F.split(whole, "\n"), line).alias("_lines")).select(
        "_id", F.xxhash64("_lines._hash").alias("_text"), F.inline(F.filter("_lines", lambda x: x["_words"] > 0))
    )
    common = lines.select("_hash", "_text").distinct().groupBy("_hash").agg(F.count("*").alias("_docs"))
    found = lines.join(common.where(F.col("_docs") > least).select("_hash"), "_hash")
    return found.groupBy("_id").agg(F.sum("_words").alias("_common_words"), F.collect_set("_hash").alias("_common"))


def _judged(docs: DataFrame, id: str, text: str, host: str, min_words: int, max_repeated: int, min_left: int) -> DataFrame:
    """``docs`` with all that :func:`with_verdicts` adds, and ``_common``, the hashes of boilerplate lines."""
    common = boilerplate(docs, id, text, host)
    measured = with_text_measures(docs, text)
    judged = measured.join(common, measured[id].eqNullSafe(common["_id"]), "left").drop("_id")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    # One comparison, not two conditions: a filter on the measures alone would move below the join and into the
    # expressions that compute them, which then run again for every word.
    left = F.when(F.col("base_failed"), -1).otherwise(100 * (F.col("n_words") - F.col("common_words")))
    return judged.select(
        *measured.columns,
        F.coalesce("_common_words", F.lit(0)).cast("bigint").alias("common_words"),
        failed.alias("base_failed"),
        "_common",
    ).withColumn("kept", left >= min_left * F.col("n_words"))


def with_verdicts(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeated: int = 50,
    min_left: int = 30,
) -> DataFrame:
    """``docs``, without the text, with its measures, ``common_words``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them repeat.
    ``kept`` is false for these and for depleted documents: less than ``min_left`` percent of the words
    stand outside boilerplate lines. Every row is kept. Rows that share an id (a NULL one too) share their
    boilerplate count; a NULL host is one host. An empty table gives an empty result.
    """
    return _judged(docs, id, text, host, min_words, max_repeated, min_left).drop(text, "_common")


def passing(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeated: int = 50,
    min_left: int = 30,
) -> DataFrame:
    """The rows of ``docs`` that :func:`with_verdicts` keeps, their texts without boilerplate lines.

    The verdict is on the whole text. Texts without such lines, and all other columns, are unchanged.
    """
    others = F.struct(*[c for c in docs.columns if c != text]).alias("_row")
    rows = docs.select(*dict.fromkeys((id, text, host)), others)
    kept = _judged(rows, id, text, host, min_words, max_repeated, min_left).where("kept")
    own = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_common", _line_hash(x, _host(host))))
    cleaned = F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(own, "\n"))
    return kept.select(*[cleaned.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])
