"""Operators on single texts: tokens, pieces, secrets, main text and quality measures. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from catalink.llm import main_text, pieces, quality_rules, secrets, token_counts
from catalink.llm.segmenter import Segmenter
from catalink.llm.tables import piece_model

ODD = [None, "", " ", "  a  b ", "\n\t", "été 中国 😀 \x00", "<s> </s>", "aaaa" * 900, " " * 700, "中" * 600, "the cat " * 400]
DOCS = "doc_id BIGINT, text STRING, source STRING"


def made_up(n: int, seed: int = 5) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("ab e tion  \nthé中er0") for _ in range(pick.choice([1, 9, 300, 900]))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model())


def test_tokens_and_pieces_equal_the_library(spark, library):
    texts = [*ODD, *made_up(60), ODD[7]]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).withColumnRenamed("source", "n_tokens")
    expected = [library.encode(t or "") for t in texts]
    counted = token_counts.with_token_counts(docs, piece_model(), limit=500).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counted] == [len(e) for e in expected]
    assert [r["n_bytes"] for r in counted] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in counted] == [len(e) > 500 for e in expected]
    encoded = pieces.encoded(docs, piece_model()).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in encoded] == expected
    assert all(r["restored"] for r in encoded)
    assert token_counts.with_token_counts(docs.limit(0), piece_model()).count() == 0


def test_wrong_guesses_and_full_tables_do_not_change_the_pieces(library):
    texts = [t for t in [*ODD, *made_up(30)] if t]
    small = Segmenter(piece_model(), chunk=7, look_back=0, cells=40_000)
    for _ in range(2):
        ids, counts = small.encode(texts)
        assert ids.tolist() == [i for t in texts for i in library.encode(t)]
        assert small.count(texts).tolist() == counts.tolist()


def test_a_repeated_character_takes_few_passes(library):
    machine, passes = Segmenter(piece_model()), []
    read = machine._read
    machine._read = lambda *args: passes.append(1) or read(*args)
    texts = ["a" * 100_000, " " * 50_000, "ha" * 9 + "-" * 30_000, "the cat sat. " * 5_000]
    for text in texts:
        ids, _ = machine.encode([text])
        assert ids.tolist() == library.encode(text)
    assert len(passes) < 10 * len(texts)


def test_secrets(spark):
    key = "Zq8" + "xK2mP9vL4wR7tB1n"  # made up, as are all below
    words = "the quick brown fox jumps over the lazy dog and runs through the internationalization department "
    texts = [None, "", words * 20, f"{words} {key} end", 'é token = "abcdefgh1"', "secret: token: abcdefg", "AKIA" + "A1" * 8, "0af" * 8, "my password=abc"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    model = secrets.learn(docs.where("doc_id = 2"))
    found = secrets.with_secrets(docs, model=model).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found]
    at = len(words) + 1
    assert spans == [[], [], [], [("random", at, at + len(key))], [("assign", 2, 20)], [], [("access", 0, 20)], [("hex", 0, 24)], []]
    redacted = secrets.redacted(docs.withColumnRenamed("source", "secrets"), model=model).orderBy("doc_id").collect()
    hidden = [r["text"] for r in redacted]
    assert all(r["secrets"] == "s" for r in redacted)
    assert hidden[:4] == [None, "", words * 20, f"{words} [redacted] end"] and hidden[4] == 'é [redacted]"'


def test_randomness_is_told_from_words_not_seen_before(spark):
    pick = random.Random(3)
    syllables = "tion ing er an the re en on at ment ness able".split()
    words = ["".join(pick.choices(syllables, k=6)) + "1" for _ in range(400)]
    keys = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24)) for _ in range(400)]
    texts = [(0, " ".join(words[:200]) + " ".join(f" token={k}" for k in keys[:200]), "s")]
    strings = [*((w, False) for w in words[:200]), *((k, True) for k in keys[:200]), (None, True), (keys[0], None)]
    for model in (
        secrets.learn(spark.createDataFrame(texts, DOCS)),
        secrets.learn(spark.createDataFrame(strings, "string STRING, is_key BOOLEAN"), "string", "is_key"),
    ):
        right = sum(model.score(w) <= 12 for w in words[200:]) + sum(model.score(k) > 12 for k in keys[200:])
        assert right >= 390


def test_values_are_learnt_without_their_names():
    text = 'see password: "hunter22xx and token=abc123== or api_key = ' + "0af" * 8  # made up
    ordinary, values = secrets.labelled(text)
    assert ordinary.split() == ["see", "and", "or"]
    assert values.split() == ["hunter22xx", "abc123==", "0af" * 8, "0af" * 8]  # the last is found by two rules


def test_many_secrets_in_one_text(spark):
    text = "".join(f'token="abcdef{i}" Zq8xK2mP9vL4wR7tB1n{i} ' for i in range(40_000))  # made up
    model = secrets.learn(spark.createDataFrame([(0, "plain words of a text " * 90, "s")], DOCS))
    (row,) = secrets.with_secrets(spark.createDataFrame([(0, text, "s")], DOCS), model=model).selectExpr("secrets.kind AS kinds").collect()
    assert row["kinds"] == ["assign", "random"] * 40_000


def test_main_text(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>One</a></li></ul></nav><div class="cookie-notice">We use cookies on this site to serve you better.</div>
    <article><header><h1>A &amp; B</h1></header><p>First  line<br>goes on.</p><p>Two.<script>var p = "</p>";</script>
    <form><input><p>Sign up for our letter</p></form><aside>Read also</aside><p><b>Last &lt;one&gt;</p></article>
    <div id=comments><p>I liked this article very much, thank you for writing it up for all of us.</p></div><footer>&copy; us</footer>"""
    plain = "<body><div><p>" + "Some words that make a long enough paragraph of plain text. " * 4 + "</p></div><ul><li><a href=/>Next</a></li></ul>"
    pages = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<p"), (4, plain)], "page_id BIGINT, html STRING")
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(pages).collect()}
    assert got[0] == "A & B\nFirst line goes on.\nTwo.\nLast <one>"
    assert got[1] == got[2] == ""
    assert got[4].startswith("Some words") and "Next" not in got[4]


def test_quality_measures_and_boilerplate(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    notice = "This notice stands below every page of the host and says nothing " * 12
    rows = [(i, f"{body(i)}\n{body(i + 500)}\n{notice}{i}", "a") for i in range(40)]
    rows += [(100 + i, f"{body(900)}\n{body(901)}", "a") for i in range(60)]  # copies of one document are no boilerplate
    rows += [(200, None, None), (201, "", "a"), (202, "a b c\na b c\n\n#x", "b"), (203, "x y " * 40, "b")]
    got = {r["doc_id"]: r for r in quality_rules.with_verdicts(spark.createDataFrame(rows, DOCS), max_repeated=101).collect()}
    assert len(got) == len(rows)
    assert all(got[100 + i]["kept"] and not got[100 + i]["common_words"] for i in range(60))
    assert [got[202][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [7, 8, 1, 1, 6]
    assert got[203]["n_repeat_words"] == 80 and got[200]["n_words"] == 0 and not got[201]["kept"]
    passed = quality_rules.passing(spark.createDataFrame(rows, DOCS))
    assert passed.columns == ["doc_id", "text", "source"] and {r[0] for r in passed.collect()} == {100 + i for i in range(60)}


def test_hosts_lose_documents_that_are_nearly_all_boilerplate(spark):
    notice = "\n".join(f"line {c} of the legal notice that every page of this host repeats in full below its text" for c in "abcdefgh")
    rows = [(i, f"{' '.join(f'k{i}y{k}' for k in range(12))}\n{notice}", "a") for i in range(30)]
    shuffled = [(i, "\n".join(random.Random(i).sample(t.split("\n"), 9)), s) for i, t, s in rows]
    own = [(99, " ".join(f"z{k}" for k in range(80)), "a")]
    got = {r["doc_id"]: r for r in quality_rules.with_verdicts(spark.createDataFrame(shuffled + own, DOCS).limit(31), min_left=30).collect()}
    assert got[99]["kept"] and got[0]["n_words"] > 100


def with_notice(ids: range) -> tuple[list[tuple[int, str, str]], str]:
    """Documents of one host with a line of their own each, above the same eight lines in the same order."""
    notice = "\n".join(f"line {c} of the legal notice that every page of this host repeats in full below its text" for c in "abcdefgh")
    own = lambda i: " ".join("".join("klmnopqrst"[int(d)] for d in f"{i}{k}") for k in range(12))
    return [(i, f"{own(i)}\n{notice}", "a") for i in ids], notice


def test_a_notice_in_fixed_order_is_boilerplate(spark):
    rows, notice = with_notice(range(30))
    copies = [(100 + i, "\n".join(f"copied line {c} with some words" for c in "abcdefghijkl"), "a") for i in range(30)]
    got = {r["doc_id"]: r for r in quality_rules.with_verdicts(spark.createDataFrame(rows + copies, DOCS), max_repeated=101).collect()}
    assert all(got[i]["common_words"] == len(notice.split()) and not got[i]["kept"] for i in range(30))
    assert all(got[100 + i]["common_words"] == 0 and got[100 + i]["kept"] for i in range(30))


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    rows, notice = with_notice(range(25))
    others = spark.range(1000, 4000).selectExpr("id AS doc_id", "concat('text ', translate(id, '0123456789', 'klmnopqrst')) AS text", "'a' AS source")
    docs = spark.createDataFrame(rows, DOCS).union(others)
    got = quality_rules.with_verdicts(docs).where("common_words > 0").collect()
    assert {(r["doc_id"], r["common_words"]) for r in got} == {(i, len(notice.split())) for i in range(25)}


def test_kept_documents_lose_their_boilerplate_lines(spark):
    rows, notice = with_notice(range(25))
    more = lambda i: " ".join(f"m{i}n{k}" for k in range(200))
    docs = [(i, f"{more(i)}\n\n{t}\n Last  line of {more(i)[:9]}", s) for i, t, s in rows]
    other = (99, f"{more(99)}\n{notice}", "b")  # another host, where the notice is no boilerplate
    got = {r["doc_id"]: r["text"] for r in quality_rules.passing(spark.createDataFrame([*docs, other], DOCS)).collect()}
    assert got == {99: other[1]} | {i: t.replace(f"{notice}\n", "") for i, t, _ in docs}


def test_encoding_and_decoding_are_inverse(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], DOCS)
    ids = docs.withColumn("ids", pieces.encode(docs["text"], piece_model()))
    back = ids.withColumn("back", pieces.decode(ids["ids"], piece_model())).orderBy("doc_id").collect()
    assert [r["back"] for r in back] == [t or "" for t in ODD]
