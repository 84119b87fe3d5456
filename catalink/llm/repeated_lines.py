"""Dropping lines that many documents share, without moving any text to find them.

Every long enough line becomes a 128-bit hash with its document and position. These narrow rows are range-partitioned
by hash and sorted by document and position, so that reading them in order meets the first row of each document.
What comes back is a bitmap for each document that loses lines, with a bit for every line to drop and only those
words of 64 bits that hold one.

Everything is a built-in expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import WORD_SPACE, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPREAD = 64  # parts into which the documents of one line are dealt, so that a very common line fills no task


def _key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case."""
    inner = F.btrim(line, F.lit(WORD_SPACE))
    plain = F.octet_length(inner) == F.length(inner)  # only ASCII: the fast way does the same
    return F.when(plain, F.lower(inner)).otherwise(F.translate(inner, UPPER, LOWER))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def dropped_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """For each document that loses lines: ``id``, ``print`` (a hash of its text) and ``words``, its sparse bitmap of lines to
    drop: ``at``, the number of a word, and ``bits``. Line ``n`` is bit ``n % 64`` of word ``n div 64``.

    A line of ``min_chars`` or more, compared without outer white space and with A-Z in lower case, that at least
    ``min_docs`` documents hold, is dropped in all of them but the one with the largest id.
    """
    lines = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.xxhash64(text).alias("print"), F.posexplode(_lines(text)).alias("position", "line"))
    keys = lines.where(F.length(F.btrim("line", F.lit(WORD_SPACE))) >= min_chars).withColumn("line", _key(F.col("line")))
    rows = saved(keys.select("id", "print", "position", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("more")), "lines")

    line, part = ["hash", "more"], F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("part")
    dealt = rows.select(*line, part, "id", "position").repartitionByRange(*line, "part")
    before = F.lag("id").over(Window.partitionBy(*line, "part").orderBy(F.desc("id"), "position"))
    firsts = dealt.withColumn("before", before).where("before IS NULL OR before <> id")
    common = firsts.groupBy(*line).agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)

    dropped = rows.join(common, line).where("id <> keeper")
    words = dropped.groupBy("id", "print", F.expr("position div 64").cast("int").alias("at")).agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return words.groupBy("id", "print").agg(F.sort_array(F.collect_list(F.struct("at", "bits"))).alias("words"))


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` without the lines that :func:`dropped_lines` finds, the others joined as before, and with ``n_lines``, the
    lines before, and ``n_dropped``.

    A NULL or empty text is one empty line. Every row is kept. Rows that share an id count as one document; rows without an
    id count as none and keep all lines. Columns of the two added names are replaced.
    """
    found = dropped_lines(docs, id, text, min_docs, min_chars)
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("print"))
    # The words without those left out, so that a line finds its own at once.
    words = F.expr("flatten(transform(words, (w, i) -> concat(array_repeat(0L, w.at - coalesce(get(words, i - 1).at, -1) - 1), array(w.bits))))")
    marked = rows.join(found, ["id", "print"], "left").select("row", _lines(f"row.`{text}`").alias("lines"), words.alias("words"))
    left = F.expr("filter(lines, (x, i) -> coalesce(shiftrightunsigned(get(words, cast(i div 64 AS INT)), i % 64) & 1, 0) = 0)")
    cleaned = F.when(F.col("words").isNull(), F.coalesce(F.col("row")[text], F.lit(""))).otherwise(F.array_join(left, "\n"))
    return marked.select(
        *[cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept],
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.expr("aggregate(words, 0L, (n, w) -> n + bit_count(w))"), F.lit(0)).alias("n_dropped"),
    )
