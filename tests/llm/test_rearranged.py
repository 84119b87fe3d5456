"""Fill-in-the-middle, repeated lines and the audit of sources, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from catalink.llm import fill_in_middle, repeated_lines, source_audit

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n BIGINT"
SPACE = " \t\n\x0b\x0c\r"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def middle_last(id: int, text: str) -> tuple:
    units, digest = UNIT.findall(text), hashlib.sha256(f"42:{id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return text, "plain", len(units), None, None
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 80
    return (f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"), "spm" if spm else "psm", len(units), len(p), len(m)


def test_middles_are_cut_as_drawn_and_texts_restored(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices(["wörd", "a", " ", "\n", " ", "字", "<", "<P", "S>", "😀"], k=pick.randrange(40))) for _ in range(300)]
    texts += ["", " ", "x", " x ", "<P>", "a <M> b", "word " * 40_000]
    rows = [(i, t, None, None, 7) for i, t in enumerate(texts * 2)] + [(9999, None, None, None, 7)]
    made = fill_in_middle.with_middle_last(spark.createDataFrame(rows, DOCS))
    assert made.columns == ["doc_id", "lang", "source", "text", "form", "n", "prefix_chars", "middle_chars"]
    got = {r["doc_id"]: r for r in made.withColumn("back", fill_in_middle.restored(made["text"], made["form"])).collect()}
    for id, text, *_ in rows:
        r = got[id]
        assert (r["text"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) == middle_last(id, text or "")
        assert r["back"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.with_middle_last(made.limit(0)).count() == 0


def without_common_lines(rows: list[tuple], least: int, chars: int) -> dict:
    key = lambda line: line.strip(SPACE).translate(A_TO_Z)
    holders = defaultdict(set)
    for id, text, *_ in rows:
        for line in (text or "").split("\n") if id is not None else []:
            if len(key(line)) >= chars:
                holders[key(line)].add(id)
    out = {}
    for id, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = lambda x: id is not None and len(holders[key(x)]) >= least and max(holders[key(x)]) != id
        out[id, text] = len(lines), sum(map(gone, lines)), "\n".join(x for x in lines if not gone(x))
    return out


def test_repeated_lines_stay_in_the_last_document_only(spark):
    pick = random.Random(5)
    lines = ["", " ", "short", *(f"{'Ä' * (i % 3)} This Line is long enough, number {i}" for i in range(60))]
    odd = lambda line: pick.choice([line, line.upper() if line.isascii() else line, f"\t{line}  "])
    rows = [(i, "\n".join(odd(pick.choice(lines)) for _ in range(pick.choice([1, 5, 200]))), None, None, i) for i in range(150)]
    rows += [(i, lines[-1], None, None, i) for i in range(200, 900)]  # one line in most documents
    rows += [(1000, None, None, None, 0), (1001, "", None, None, 0), (None, lines[-1], None, None, 0), (7, lines[-1], None, None, 0)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"lang": "words", "source": "hash"})
    got = repeated_lines.without_repeated_lines(docs, min_docs=9, min_chars=30)
    assert got.columns == ["doc_id", "text", "words", "hash", "n", "n_lines", "n_dropped"]
    want = without_common_lines(rows, 9, 30)
    assert Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()) == Counter((i, *want[i, t]) for i, t, *_ in rows)
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def audit(rows: list[tuple], least: int, most: int) -> set[tuple]:
    holders, counts, groups = defaultdict(set), Counter(), set()
    for i, (_, text, lang, source, _) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in TERM.findall(text or ""):
            holders[lang, term.translate(A_TO_Z)].add(i)
            counts[lang, source, term.translate(A_TO_Z)] += 1
    out = set()
    for lang in {g[0] for g in groups}:
        terms = [t for (l, t), found in holders.items() if l == lang and len(found) >= least]
        sources = [s for l, s in groups if l == lang]
        n = {s: [counts[lang, s, t] for t in terms] for s in sources}
        n[None] = [sum(x) for x in zip(*n.values())]
        p = {s: [1 + 10**9 * (c + 5) // (sum(x) + 5 * len(terms)) for c in x] for s, x in n.items()}
        for s in sources:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p[s], p[o])), o.encode(), o) for o in sources if o != s)
            more = sorted((b - a, t.encode(), t) for a, b, t, c in zip(p[s], p[None], terms, n[s]) if c and a > b)
            for part, found in (("pair", pairs), ("term", more[:most])):
                out |= {(lang, s, part, x[2], -x[0], k) for k, x in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])  # as it is, and with small tasks and blocks
def test_audit_of_sources(spark, monkeypatch, small):
    pick = random.Random(6)
    words = ["a", "the", "The", "straße", "ÄRGER", "internationally", "international", "字字字", "x" * 5000, *(f"{a}word{b}" for a in "abcde" for b in "fghij")]
    if small:
        for name, value in (("CELLS", 20), ("SOURCES", 2), ("HELD", 50)):
            monkeypatch.setattr(source_audit, name, value)
    rows = [
        (i, pick.choice([" ", "1", "-\n", "_"]).join(pick.choices(words, weights=[40 / (k + 1) for k in range(len(words))], k=pick.randrange(30))), lang, source, 0)
        for i in range(400)
        for lang, source in [(pick.choice(["en", "fr", None]), pick.choice(["s1", "s2", "s3", "é", None]))]
    ]
    rows += [(1, None, "en", "empty", 0), (2, "rare words only", "xx", "s1", 0), (3, "1 2", "xx", "s2", 0), (3, "1 2", "xx", "s2", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = [tuple(r) for r in source_audit.divergence(docs, min_docs=8, most=6).collect()]
    assert len(got) == len(set(got)) and set(got) == audit(rows, 8, 6)
    assert source_audit.divergence(docs.limit(0)).count() == 0
