"""The text queries over stored tables, odd rows included, against plain Python."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import corpus_pipeline
import numpy as np
import pyarrow.parquet as pq
import pytest
from catalink.llm import queries
from catalink.llm.tables import piece_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(data_dir):
    return data_dir / "odd"


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str]:
    rows = pq.read_table(odd / "documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model())


def by_id(df, id: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[id]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower(text: str) -> str:
    """With A-Z alone in lower case."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_tokens_and_pieces(spark, odd, texts, library):
    counts, pieces = (by_id(q(spark, str(odd))) for q in (queries.document_token_counts, queries.document_pieces))
    assert counts.keys() == pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text)
        assert (counts[i]["n_bytes"], counts[i]["n_tokens"], counts[i]["over_limit"]) == (len(text.encode()), len(ids), len(ids) > 4096)
        assert pieces[i]["token_ids"] == ids and pieces[i]["restored"]


def plain_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Start, rank of the kind, kind and end, found by reading on from every place where a secret may begin."""
    found = []
    run = lambda at, allowed: next((k for k in range(at, len(text)) if text[k] not in allowed), len(text))
    digits, small = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    at = 0
    while at < len(text):
        if text[at] not in "PpSsTtAa":
            at += 1
            continue
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower(text[at : at + len(n)]) == n), None)
        end = at
        if name:
            k = at + len(name)
            k += text[k : k + 1] in ('"', "'") and k < len(text)
            k = run(k, " ")
            if text[k : k + 1] in (":", "=") and k < len(text):
                k = run(k + 1, " ")
                k += text[k : k + 1] in ('"', "'") and k < len(text)
                end = run(k, small + small.upper() + digits + "+/_.=-")
                if end == k:
                    end = at
                elif end - k >= 6:
                    found.append((at, 0, "assign", end))
        at = max(end, at + 1)
    for rank, kind, begin, allowed, least in ((1, "access", "AKIA", small.upper() + digits, 20), (2, "hex", "", "abcdef" + digits, 24)):
        at = 0
        while at < len(text):
            end = run(at + len(begin), allowed) if text.startswith(begin, at) else at
            if end > at + len(begin) and end - at >= least:
                found.append((at, rank, kind, end))
            at = end if end > at + len(begin) else at + 1
    return sorted(found)


def test_secrets(spark, odd, texts):
    got = by_id(queries.document_secrets(spark, str(odd)))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_secrets(text)
        kinds = Counter(kind for _, _, kind, _ in spans)
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [kinds[k] for k in ("assign", "access", "hex")]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert got[i]["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in got[i]["spans"].split(",") if s and not s.startswith("random")] == listed


def test_components(spark, odd, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)
    for a, b in {pair for ids in holders.values() for pair in combinations(sorted(ids), 2)}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    got = by_id(queries.document_components(spark, str(odd)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), top(i)) for i in texts}


def test_nearest_embeddings(spark, odd):
    rows = pq.read_table(odd / "embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    good = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    whole = {r["vec_id"]: np.floor(np.array(r["embedding"], np.float64) * 1024).astype(np.int64) for r in good}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, str(odd)).collect()} == expected


def test_conversations(spark, data_dir):
    store = data_dir / "sf0.001"
    turns = defaultdict(list)
    for r in pq.read_table(store / "conversations.parquet").to_pylist() + [dict(zip(("conv_id", "turn", "role", "text"), r)) for r in queries.CONTROL_STRINGS]:
        turns[r["conv_id"]].append((r["turn"], r["role"], r["text"] or ""))
    got = by_id(queries.formatted_conversations(spark, str(store)), "conv_id")
    assert got.keys() == turns.keys()
    for i, rows in turns.items():
        rows.sort()
        said = "".join(text for _, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        assert (got[i]["n_turns"], got[i]["loss_chars"]) == (len(rows), len(said))
        assert (got[i]["turns_sha256"], got[i]["loss_sha256"]) == tuple(sha256(x.encode()).hexdigest() for x in (whole, said))


def test_quality(spark, odd, texts):
    got = by_id(queries.document_quality(spark, str(odd)))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert got[i]["base_failed"] == failed and not (failed and got[i]["kept"])


def test_pipeline(spark, odd, texts, library):
    """Distinct clean documents come through, as piece ids of their text without secrets, and copies of one stand apart."""
    quality, groups = (by_id(q(spark, str(odd))) for q in (queries.document_quality, queries.document_components))
    rows = corpus_pipeline.run(spark, str(odd)).collect()
    kept = Counter(r["doc_id"] for r in rows)
    assert {i for i in texts if not quality[i]["kept"]}.isdisjoint(kept)
    assert {groups[i]["component_id"] for i in kept} == {groups[i]["component_id"] for i in texts if quality[i]["kept"]}
    assert set(kept.values()) <= {1, 2}
    assert all(a["doc_id"] != b["doc_id"] for a, b in zip(rows, rows[1:]))
    assert all(r["restored"] and not plain_secrets(library.decode(r["token_ids"])) for r in rows)
