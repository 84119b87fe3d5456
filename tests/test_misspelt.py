"""Titles one or two typing errors apart, against the distances of all pairs. All titles are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

from catalink.operators.misspelt import MOVED, similar_titles

PRODUCTS = "product_id BIGINT, product_name STRING"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_pair_within_two_errors_is_found(spark):
    pick = random.Random(4)
    titles = {"a", "b", "ab", "abc", "abcd", "1", "12", "1a", "a1", "lamp 10", "lamp 11", "lamp 10 w", "crème", "creme", "😀 mug", "mug"}
    for _ in range(12):
        base = "".join(pick.choice("abcé ") for _ in range(pick.randrange(3, 14))).strip() or "a"
        for _ in range(14):
            letters = list(base)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(letters) + 1)
                letters[at : at + pick.randrange(2)] = pick.choice(["", "a", "b", "é", "7"])
            titles.add(" ".join("".join(letters).split()) or "b")
    rows = [(i, t) for i, t in enumerate(sorted(titles))]
    digits = lambda t: re.sub("[^0-9]", "", t)
    expected = {(a, b, d, 1, 1) for a, b in combinations(sorted(titles), 2) if digits(a) == digits(b) and (d := distance(a, b)) <= 2}
    got = similar_titles(spark.createDataFrame(rows, PRODUCTS)).collect()
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected


def test_titles_are_compared_in_plain_form(spark):
    rows = [(1, "Red  Lamp"), (1, " red lamp"), (2, "RED LAMP"), (None, "red lanp"), (3, None), (4, " "), (5, "café cup"), (6, "café cups")]
    got = similar_titles(spark.createDataFrame(rows, PRODUCTS))
    assert {tuple(r) for r in got.collect()} == {("red lamp", "red lanp", 1, 2, 0), ("café cup", "café cups", 1, 1, 1)}
    assert similar_titles(spark.createDataFrame([], PRODUCTS)).count() == 0


def test_a_title_is_sent_to_few_places():
    assert len(set(MOVED)) == len(MOVED) == 12  # the fewest with which no pair is missed; every one is a row for each title


def test_titles_are_sent_in_order_with_short_keys(spark):
    plan = similar_titles(spark.createDataFrame([(1, "a")], PRODUCTS))._jdf.queryExecution()
    sent = [x for x in plan.executedPlan().toString().splitlines() if "Exchange hashpartitioning(key#" in x]
    assert len(sent) == 2 and not any("L, " in x for x in sent)  # Spark marks columns of eight bytes with an L
    assert plan.optimizedPlan().toString().count("Sort [title") == 2


def test_a_part_found_at_several_places_gives_one_pair(spark):
    rows = [(1, "a" * 9), (1, "a" * 9), (2, "A" * 9), (None, "a" * 10), (3, "a" * 12), (4, "a" * 9 + "1"), (None, None)]
    got = similar_titles(spark.createDataFrame(rows, PRODUCTS)).collect()
    assert sorted(tuple(r) for r in got) == [("a" * 9, "a" * 10, 1, 2, 0), ("a" * 10, "a" * 12, 2, 0, 1)]
