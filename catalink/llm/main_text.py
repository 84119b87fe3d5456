"""The main text of web pages.

A page is read as a flat list of text blocks. Each block has its number of words, its link density
(the share of words inside links), the same of the blocks before and after it, the words outside links in
its section of the page, and the nearest container around it that says what it holds. A decision tree,
grown from the small labelled table below, tells text from the rest. A short line of an article thus stays
because it stands among text, and a short notice on its own does not.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|title|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    # A quote counts only where a value starts. A tag that is never closed ends with the page, so no text is read twice.
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words in a class, id or role that name something around an article.
AROUND = re.compile(
    r"(?:\b|_)(?:nav|navbar|navigation|menu|breadcrumbs?|masthead|header|banner|footer|contentinfo|sidebar|aside|complementary"
    r"|ads?|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|comments?|respond|replies|disqus|share|sharing|social|related|newsletter|subscribe|signup|login|search|widget|pagination)(?:\b|_)",
    re.IGNORECASE,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article aside body dialog div footer form header main menu nav section td".split())
CHROME = frozenset("nav aside footer form header dialog menu".split())

FEATURES = ("container", "words", "links", "words_before", "links_before", "words_after", "links_after", "words_in_section")
#: Blocks labelled by hand: the features, then 1 for main text. container: 1 in an article, -1 in something around it, 0 unknown.
LABELLED = """
 1 120 0.00  90 0.00  80 0.00 400 1
 1   2 0.00  60 0.00  70 0.00  90 1
 1   1 0.00   0 0.00   0 0.00  90 1
 1   9 0.00   4 0.00 150 0.00 400 1
 1  40 0.50  80 0.00  90 0.10 400 1
 1   3 1.00  50 0.00  60 0.00  90 1
 1  12 0.00   1 1.00   2 0.00 400 1
 1   4 0.00  70 0.00   9 0.10  90 1
 1  15 0.20   1 1.00   1 1.00 400 1
 1   3 0.00  40 0.00   1 0.00   3 1
 1   2 0.00   1 1.00   0 0.00   2 1
 1   5 1.00   3 0.00   2 0.00   5 1
-1   1 1.00   1 1.00   1 1.00   5 0
-1   8 0.00   1 1.00  11 0.00  12 0
-1  60 0.00  40 0.00  50 0.00 210 0
-1 140 0.00  90 0.00   0 0.00 290 0
-1  12 0.20 110 0.00   0 0.00  16 0
-1   6 0.00  80 0.00  90 0.00  10 0
-1  30 0.60  20 0.50  10 0.90  34 0
-1  25 0.00  25 0.00  25 0.00  29 0
-1   3 0.00  60 0.00  40 0.00 190 0
-1  45 0.00   4 0.00  60 0.00 240 0
-1   2 0.00   2 0.00   2 0.00  60 0
 0  90 0.00  70 0.00  80 0.00 270 1
 0  45 0.10   6 0.00  60 0.00 180 1
 0  30 0.05  40 0.00   2 1.00 120 1
 0  18 0.00  35 0.00  50 0.10 150 1
 0   7 0.00   2 1.00  70 0.00 210 1
 0   5 0.00  60 0.00  65 0.00 195 1
 0   4 0.00  45 0.00  30 0.10 135 1
 0  48 0.00   0 0.00   1 1.00 144 1
 0  80 0.02   1 1.00   2 1.00 240 1
 0  60 0.00   0 0.00   0 0.00 180 1
 0  33 0.10   3 1.00   4 0.80  30 1
 0   3 0.00  40 0.00   1 0.00 180 1
 0   1 0.00   3 0.00   1 0.00 180 1
 0   1 0.00   1 0.00  60 0.00 180 1
 0   2 0.00  60 0.00   2 0.00 180 1
 0   2 0.00  60 0.00   0 0.00 180 1
 0   5 0.00  30 0.00   4 1.00  95 1
 0   4 0.00   2 1.00   3 0.00  70 1
 0   6 0.00   4 0.00   5 0.00  60 1
 0   3 0.00   5 0.00   4 0.00 120 1
 0   9 0.20   7 0.00  80 0.00 240 1
 0   2 1.00   2 1.00   2 1.00   2 0
 0   1 1.00   1 1.00  50 0.00   2 0
 0   3 0.90  60 0.00   3 1.00   2 0
 0  35 0.80   4 1.00   5 1.00   9 0
 0  40 0.60  50 0.00   5 1.00  18 0
 0   6 0.00   1 1.00   4 0.00   8 0
 0   8 0.10  50 0.00   0 0.00   9 0
 0   5 0.00   3 0.50   2 1.00   7 0
 0   9 0.00   0 0.00   3 1.00  11 0
 0   2 0.00  60 0.00   0 0.00   2 0
 0   4 0.00  50 0.00   3 1.00   4 0
 0   7 0.00  90 0.00   5 0.00  12 0
 0   3 0.00   0 0.00  40 0.00   3 0
 0  10 0.00   2 1.00  70 0.00  10 0
 0  12 0.00   3 0.00   1 1.00  15 0
 0   3 1.00  60 0.00  50 0.00 180 0
 0  12 0.90  40 0.00  70 0.00 220 0
 0   1 1.00   1 1.00   1 1.00  90 0
"""


@dataclass
class Tree:
    """A binary decision tree over numeric features."""

    value: int
    feature: int = -1
    at_most: float = 0.0
    branches: list[Tree] = field(default_factory=list)

    @classmethod
    def grown(cls, rows: list[list[float]]) -> Tree:
        """Split until every leaf has one label, each time where the Gini impurity falls most."""
        labels = [int(r[-1]) for r in rows]
        tree = cls(int(2 * sum(labels) >= len(labels)))
        if len(set(labels)) < 2:
            return tree

        def impurity(part: list[list[float]]) -> float:
            ones = sum(r[-1] for r in part)
            return 2 * ones * (len(part) - ones) / len(part)

        best = None
        for f in range(len(rows[0]) - 1):
            values = sorted({r[f] for r in rows})
            for low, high in zip(values, values[1:]):
                cut = (low + high) / 2
                sides = [r for r in rows if r[f] <= cut], [r for r in rows if r[f] > cut]
                cost = impurity(sides[0]) + impurity(sides[1])
                if best is None or cost < best[0] - 1e-9:
                    best = cost, f, cut, sides
        if best:
            _, tree.feature, tree.at_most, sides = best
            tree.branches = [cls.grown(side) for side in sides]
        return tree

    def decide(self, row: list[float]) -> int:
        tree = self
        while tree.branches:
            tree = tree.branches[row[tree.feature] > tree.at_most]
        return tree.value


@lru_cache
def classifier(labelled: str = LABELLED) -> Tree:
    """The tree grown from a labelled table: a line for each block, with its features and 1 or 0."""
    return Tree.grown([[float(x) for x in line.split()] for line in labelled.strip().splitlines()])


def blocks(html: str) -> list[tuple[str, int, int, float, int]]:
    """Text, container (1, 0 or -1), words, link density and section (a number) of each text block of a page, in page order."""
    found: list[tuple[str, int, int, float, int]] = []
    open_tags: list[tuple[str, int, int]] = []  # with the container and the section in force inside
    sections = 0
    text: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            _, container, section = open_tags[-1] if open_tags else ("", 0, 0)
            found.append((" ".join(words), container, len(words), min(1.0, linked / len(words)), section))
        text.clear()
        linked = 0

    def read(part: str) -> None:
        nonlocal linked
        text.append(part)
        if in_link:
            linked += len(part.split())

    at = 0
    for m in MARKUP.finditer(html):
        read(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            if m[1]:
                text.append(" ")
            continue
        if name == "a":
            in_link = int(not m[2])
        if name in INLINE:
            if name == "br":
                text.append(" ")
            if name != "span" or not m[4]:
                continue
        else:
            end_block()
        if m[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in EMPTY and name not in INLINE and not m[4].endswith("/"):
            _, inside, section = open_tags[-1] if open_tags else ("", 0, 0)
            if name in SECTIONS:
                section = sections = sections + 1
            if name in ("article", "main"):
                inside = 1
            elif name in CHROME and not (name == "header" and inside == 1):
                inside = -1
            elif name not in ("html", "body") and m[4] and any(AROUND.search("".join(x)) for x in LABEL.findall(m[4])):
                inside = -1
            if name == "p":  # a paragraph ends where the next one starts, and is often left open
                while open_tags and open_tags[-1][0] == "p":
                    open_tags.pop()
            open_tags.append((name, inside, section))
    read(html[at:])
    end_block()
    return found


def main_text_of(html: str) -> str:
    """The main text of one page: its text blocks, joined by line breaks."""
    tree, page = classifier(), blocks(html)
    around = [(0, 0.0), *((words, links) for _, _, words, links, _ in page), (0, 0.0)]
    unlinked = Counter()
    for _, _, words, links, section in page:
        unlinked[section] += round(words * (1 - links))
    chosen = [
        text
        for i, (text, container, words, links, section) in enumerate(page)
        if tree.decide([container, words, links, *around[i], *around[i + 2], unlinked[section]])
    ]
    return "\n".join(chosen)


def main_text(html: Column) -> Column:
    """The main text of a page; an empty string if it has none, or ``html`` is NULL.

    Character references are decoded, white space within a block becomes one blank.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text_of(page) for page in pages.to_pylist()], pa.string())

    return extract(F.coalesce(html, F.lit("")))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its characters, for the main text of ``html``. Every row is kept;
    columns of these names are replaced."""
    return pages.withColumn("text", main_text(F.col(html))).withColumn("n_chars", F.length("text").cast("bigint"))
