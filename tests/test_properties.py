"""Property tests: random small catalogs with NULLs, repeats and dangling keys,
checked against brute-force Python versions of each answer."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalink.operators import listing, summaries
from helpers import as_bag, catalog, rows

# Made-up names, including case, blank, empty and accent variants of each other.
NAMES = st.sampled_from([None, "", "a", "A", "a ", "b", "\u00e9", "e\u0301"])
IDS = st.one_of(st.none(), st.integers(min_value=1, max_value=5))

PRODUCTS = st.lists(st.tuples(IDS, NAMES), max_size=8)
CATEGORIES = st.lists(st.tuples(IDS, NAMES), max_size=5)
LINKS = st.lists(st.tuples(IDS, IDS), max_size=10)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _name_key(value):
    return (value is not None, value)


def brute_pairs(products, categories, links):
    out = []
    for pid, name in products:
        matched = [cid for lpid, cid in links if pid is not None and lpid == pid]
        if not matched:
            out.append((name, None))
            continue
        for cid in matched:
            names = [cname for ccid, cname in categories if cid is not None and ccid == cid]
            out.extend((name, cname) for cname in names) if names else out.append((name, None))
    return sorted(out, key=lambda r: (_name_key(r[0]), _name_key(r[1])))


def brute_uncategorized(products, links):
    linked = {pid for pid, _ in links if pid is not None}
    return sorted({name for pid, name in products if pid not in linked or pid is None}, key=_name_key)


def brute_counts(products, categories, links):
    counts = Counter()
    for pid, name in products:
        counts[(pid, name)] += 0
        if pid is None:
            continue
        for lpid, cid in links:
            if lpid == pid and cid is not None:
                counts[(pid, name)] += sum(1 for ccid, cname in categories if ccid == cid and cname is not None)
    return counts


def brute_coverage(products, categories, links):
    pairs = brute_pairs(products, categories, links)
    with_names = {name for name, cname in pairs if cname is not None}
    without = set(brute_uncategorized(products, links))
    total = len(products)
    pct = None if total == 0 else len(with_names) / total * 100
    return (total, len(with_names), len(without), pct)


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_pairs_match_brute_force(spark, products, categories, links):
    tables = catalog(spark, products, categories, links)
    expected = brute_pairs(products, categories, links)
    got = rows(listing.product_category_pairs(*tables))
    assert got == expected
    assert len(got) >= len(products)


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_uncategorized_match_brute_force(spark, products, categories, links):
    p, _, l = catalog(spark, products, categories, links)
    got = [r[0] for r in rows(listing.uncategorized_products(p, l))]
    assert got == brute_uncategorized(products, links)
    unresolved = {r[0] for r in rows(listing.unresolved_pairs(*catalog(spark, products, categories, links)))}
    assert set(got) <= unresolved


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_lists_match_brute_force(spark, products, categories, links):
    tables = catalog(spark, products, categories, links)
    got = rows(summaries.category_lists(*tables))
    expected = brute_counts(products, categories, links)
    assert Counter((name, count) for name, count, _ in got) == Counter(
        (name, count) for (_, name), count in expected.items()
    )
    for _, count, names in got:
        assert len(names) == count
    assert sum(c for _, c, _ in got) == sum(1 for _, c in brute_pairs(products, categories, links) if c is not None)


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_coverage_matches_brute_force(spark, products, categories, links):
    tables = catalog(spark, products, categories, links)
    got = rows(summaries.coverage_stats(*tables))[0]
    expected = brute_coverage(products, categories, links)
    assert got[:3] == expected[:3]
    assert (got[3] is None) == (expected[3] is None)
    if expected[3] is not None:
        assert abs(got[3] - expected[3]) < 1e-9


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_link_quality_matches_brute_force(spark, products, categories, links):
    tables = catalog(spark, products, categories, links)
    product_ids = {pid for pid, _ in products if pid is not None}
    category_ids = {cid for cid, _ in categories if cid is not None}
    expected = (
        len(links),
        len(links) - len(set(links)),
        sum(1 for pid, _ in links if pid is None),
        sum(1 for _, cid in links if cid is None),
        sum(1 for pid, _ in links if pid is not None and pid not in product_ids),
        sum(1 for _, cid in links if cid is not None and cid not in category_ids),
    )
    assert rows(summaries.link_quality_counts(*tables)) == [expected]


@SETTINGS
@given(PRODUCTS, CATEGORIES, LINKS)
def test_repartitioning_changes_nothing(spark, products, categories, links):
    p, c, l = catalog(spark, products, categories, links)
    spread = (p.repartition(3), c.repartition(2), l.repartition(4))
    assert rows(listing.product_category_pairs(*spread)) == rows(listing.product_category_pairs(p, c, l))
    assert as_bag(rows(summaries.category_lists(*spread))) == as_bag(rows(summaries.category_lists(p, c, l)))
