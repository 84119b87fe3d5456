"""Finding product titles that differ by one or two typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.contracts import PRODUCT_COLUMNS, PRODUCT_ID, PRODUCT_NAME, PRODUCTS_LABEL, check_columns, project
from catalink.functions.titles import plain_title

ERRORS = 2

#: Where an unchanged part can be: its number, by how much the other title is longer, and by how much the part is moved in it.
MOVED = [
    (i, longer, shift)
    for i in range(ERRORS + 1)
    for longer in range(ERRORS + 1)
    for shift in range(-i, i + 1)
    if abs(longer - shift) <= ERRORS - i
]
UNMOVED = [(i, 0, 0) for i in range(ERRORS + 1)]


def _by_part(titles: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """``titles`` with a ``key`` for each of the ``places`` (as in ``MOVED``) that lies inside the title: a hash of the part there, its
    number, the length of the title cut that way and the digits. It is a short one, as hashes do not compress. Titles that meet by chance
    are told apart by their distance."""
    i, longer, shift = (F.lit(list(numbers))[F.col("place")] for numbers in zip(*places))
    title, length = F.col("title"), F.length("title") - longer
    start, end = (F.floor(length * k / (ERRORS + 1)).cast("int") for k in (i, i + 1))
    inside = (length > 0) & (start + shift >= 0) & (end + shift <= F.length(title))
    key = F.hash("digits", length, i, F.substring(title, start + shift + 1, end - start))
    placed = titles.select("*", F.explode(F.lit(list(range(len(places))))).alias("place"))
    return placed.where(inside).select(key.alias("key"), "products", "title")


def similar_titles(products: DataFrame) -> DataFrame:
    """Pairs of different titles that one or two inserted, deleted or replaced characters turn into each other.

    Columns: title_a (the smaller), title_b, distance, and products_a and products_b, the distinct product ids under each. Titles
    are compared as :func:`catalink.functions.titles.plain_title` writes them; NULL and empty ones take no part. Titles with
    other digits are other models or sizes, and no pair.

    Two errors leave one of three parts of the shorter title unchanged in the longer one, and in one of these cases there are just
    as many errors before the part as parts. They move it by no more than their number, and what follows has only the other errors.
    So titles meet by such a part, their digits and lengths, and only then is their distance taken. A title has 3 such keys as the shorter one and 12 as the longer one,
    and no pair is missed.
    """
    check_columns((PRODUCTS_LABEL, products, PRODUCT_COLUMNS))
    named = project(products, PRODUCT_COLUMNS).distinct().select(PRODUCT_ID, plain_title(F.col(PRODUCT_NAME)).alias("title"))
    titles = named.where("title != ''").distinct().groupBy("title").agg(F.count(PRODUCT_ID).alias("products"))

    # In order, titles that begin alike are next to each other, and take less room when they are sent to their keys.
    ordered = titles.sortWithinPartitions("title").withColumn("digits", F.regexp_replace("title", "[^0-9]+", ""))
    shorter, longer = _by_part(ordered, UNMOVED).alias("s"), _by_part(ordered, MOVED).alias("l")
    once = "s.key = l.key AND (length(s.title) < length(l.title) OR s.title < l.title)"
    same_digits = "levenshtein(regexp_replace(s.title, '[^0-9]', ''), regexp_replace(l.title, '[^0-9]', '')) = 0"  # as a last test, not as a key to sort by
    near = shorter.join(longer, F.expr(f"{once} AND levenshtein(s.title, l.title, {ERRORS}) BETWEEN 1 AND {ERRORS} AND {same_digits}"))
    pair = F.array_sort(F.array(*[F.struct(F.col(f"{side}.title"), F.col(f"{side}.products")) for side in "sl"]))
    return near.select(pair.alias("pair")).distinct().select(
        F.col("pair")[0]["title"].alias("title_a"),
        F.col("pair")[1]["title"].alias("title_b"),
        F.levenshtein(F.col("pair")[0]["title"], F.col("pair")[1]["title"]).alias("distance"),
        F.col("pair")[0]["products"].alias("products_a"),
        F.col("pair")[1]["products"].alias("products_b"),
    )
