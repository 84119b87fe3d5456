"""What the listing queries must return, worked out row by row in plain Python from a stored catalog."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq


def null_first(row):
    return tuple((value is not None, value) for value in row)


class Expected:
    """Answers for one store; ``tables`` names the product tables that are taken together."""

    def __init__(self, store, *tables: str):
        read = lambda t: [tuple(r.values()) for r in pq.read_table(f"{store}/{t}.parquet").to_pylist()]
        self.products = [row for t in tables or ("products",) for row in read(t)]
        names, self.links = defaultdict(list), defaultdict(list)
        self.category_rows = read("categories")
        for category, name in self.category_rows:
            names[category].append(name)
        for product, category in read("product_categories"):
            self.links[product].append((category, names.get(category, [None]) if category is not None else [None]))
        self.listing = []  # id, product name, category name
        for product, title in self.products:
            found = self.links.get(product, []) if product is not None else []
            self.listing += [(product, title, name) for _, hits in found for name in hits] or [(product, title, None)]

    def pairs(self):
        return sorted(((title, name) for _, title, name in self.listing), key=null_first)

    def categorized_pairs(self):
        return [pair for pair in self.pairs() if pair[1] is not None]

    def unresolved_pairs(self):
        return [pair for pair in self.pairs() if pair[1] is None]

    def categorized_products(self):
        return sorted({(title,) for title, name in self.pairs() if name is not None}, key=null_first)

    def uncategorized_products(self):
        return sorted({(title,) for product, title in self.products if product is None or product not in self.links}, key=null_first)

    def lists(self):
        """Name, number of named categories and their names, for each distinct product row; most categories first."""
        found = defaultdict(list)
        for product, title, name in self.listing:
            found[product, title] += [name] if name is not None else []
        rows = [(title, len(names), sorted(names)) for (_, title), names in found.items()]
        return sorted(rows, key=lambda r: (-r[1], null_first(r[:1])))

    def counts(self):
        return [row[:2] for row in self.lists()]

    def category_product_counts(self):
        """Product rows linked to each distinct category row, repeated links counted once."""
        holders = defaultdict(set)
        for product, found in self.links.items():
            for category, _ in found:
                holders[category].add(product)
        rows_of = defaultdict(int)
        for product, _ in self.products:
            rows_of[product] += product is not None
        return [(name, sum(rows_of[p] for p in holders[category]) if category is not None else 0) for category, name in set(self.category_rows)]
