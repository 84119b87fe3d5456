"""Structured Streaming jobs: catalog answers kept current while listings or links arrive."""

from catalink.streaming.append import appended_listings, grown_products, start_product_append
from catalink.streaming.listings import start_pairs_stream, start_uncategorized_stream

__all__ = [
    "appended_listings",
    "grown_products",
    "start_pairs_stream",
    "start_product_append",
    "start_uncategorized_stream",
]
