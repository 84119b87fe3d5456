"""Finding credentials in texts.

Three fixed rules find assignments of named secrets, access key ids and long hexadecimal strings.
Other credentials have no fixed form, but they look random. Two Markov models of neighbouring
characters, one of random strings and one of ordinary words, each give a candidate a probability;
where the first is far more likely, the candidate is a secret. Both learn from labelled strings: a table
of them, or the texts themselves, where the values that the rules find are random and all else is ordinary.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import portions

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

ALPHABET = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(ALPHABET) + 1  # 0: any other character
CLASS = np.zeros(256, np.int64)
CLASS[list(ALPHABET)] = np.arange(1, STATES)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed rules find; kinds: 0 assignment, 1 access key id, 2 hexadecimal."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def transitions(text: str) -> np.ndarray:
    """Indexes of the pairs of neighbouring characters, without pairs outside the alphabet."""
    classes = CLASS[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    pairs = classes[:-1] * STATES + classes[1:]
    return pairs[(classes[:-1] > 0) & (classes[1:] > 0)]


@dataclass(frozen=True)
class RandomnessModel:
    """``ratio``: for each pair of neighbouring characters, the logarithm of how much likelier the second
    one follows the first in random strings than in ordinary words."""

    ratio: np.ndarray

    @classmethod
    def of(cls, random: np.ndarray, ordinary: np.ndarray) -> RandomnessModel:
        """From the transition counts of both kinds. What follows a character that was rarely seen is taken from how
        common each character is: in random strings all are alike, in words not."""

        def logs(counts: np.ndarray, common: np.ndarray, extra: float) -> np.ndarray:
            counts = counts.reshape(STATES, STATES)
            return np.log((counts + extra * common) / (counts.sum(axis=1, keepdims=True) + extra)).ravel()

        even = np.full(STATES, 1 / STATES)
        common = ordinary.reshape(STATES, STATES).sum(axis=0) + 0.5
        return cls(logs(random, even, 1000.0) - logs(ordinary, common / common.sum(), 5.0))

    def score(self, string: str) -> float:
        """Log-likelihood ratio of random against ordinary; over 0: more likely random."""
        return float(self.ratio[transitions(string)].sum())


def labelled(text: str) -> tuple[str, str]:
    """The ordinary part of a text, and the values of the credentials that the rules find in it, one after another."""
    ordinary, values, at = [], [], 0
    for start, kind, end in rule_spans(text):
        values.append(ASSIGN.match(text, start)[2] if kind == 0 else text[start:end])
        ordinary.append(text[at:start])
        at = max(at, end)
    return " ".join([*ordinary, text[at:]]), " ".join(values)


def learn(samples: DataFrame, text: str = "text", random: str | None = None) -> RandomnessModel:
    """The model learnt from all rows of ``samples``.

    ``random`` names a BOOLEAN column that labels each string in ``text``: true for random ones, false for ordinary ones.
    Without it, the rows are whole texts, in which the rules tell one from the other (:func:`labelled`). Rows whose text or
    label is NULL add nothing. Only transition counts, at most two times 4,624 numbers a task, leave the executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in portions(texts):
                if random is None:
                    strings = zip(*map(labelled, texts[part]))
                else:
                    labels = batch.column(1)[part.start : part.stop].to_pylist()
                    strings = ([t for t, r in zip(texts[part], labels) if r == wanted] for wanted in (False, True))
                for total, some in zip(totals, strings):
                    total += np.bincount(transitions(" ".join(some)), minlength=STATES * STATES)
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, pair, totals[label, pair])], ["label", "pair", "n"])

    columns = [text] if random is None else [text, random]
    counted = samples.select(*columns).dropna().mapInArrow(count, "label long, pair long, n long")
    ordinary_and_random = np.zeros((2, STATES * STATES))
    for row in counted.groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        ordinary_and_random[row["label"], row["pair"]] = row["n"]
    return RandomnessModel.of(ordinary_and_random[1], ordinary_and_random[0])


def secret_spans(text: Column, model: RandomnessModel, least: float = 12.0) -> Column:
    """Spans (``kind``, ``start``, ``end``; in characters from 0, end exclusive) of the secrets in ``text``, by start.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``. A random one has 16 characters or more, letters and digits
    among them, a ratio over ``least``, and touches no span of the other kinds. None for NULL or empty texts.
    """
    kinds = ("assign", "access", "hex", "random")

    def all_spans(text: str) -> list[dict]:
        found = rule_spans(text)
        starts, reach = [a for a, _, _ in found], [0, *accumulate((b for _, _, b in found), max)]
        for m in CANDIDATE.finditer(text):
            if LETTER.search(m[0]) and DIGIT.search(m[0]) and reach[bisect_left(starts, m.end())] <= m.start():
                if model.score(m[0]) > least:
                    found.append((m.start(), 3, m.end()))
        return [{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(found)]

    out = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_spans(t) for t in texts.to_pylist()], out)

    return find(F.coalesce(text, F.lit("")))


def with_secrets(docs: DataFrame, text: str = "text", model: RandomnessModel | None = None) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each text; the model is learnt from these texts if none is given.
    Every row is kept; a column named ``secrets`` is replaced."""
    return docs.withColumn("secrets", secret_spans(F.col(text), model or learn(docs, text)))


def redacted(docs: DataFrame, text: str = "text", mark: str = "[redacted]", model: RandomnessModel | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets by one. Other rows and
    columns stay as they are."""
    spans = "_".join(["spans", *docs.columns])  # longer than the name of any column
    found = docs.withColumn(spans, secret_spans(F.col(text), model or learn(docs, text)))
    pieces = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] < done["at"], done["out"])
            .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
            .alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return found.withColumn(text, F.when(F.size(spans) > 0, pieces).otherwise(F.col(text))).select(*docs.columns)
