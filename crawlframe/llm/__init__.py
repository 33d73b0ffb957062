"""Build training data from crawled text: extraction, filtering, deduplication, mixing, packing.

Nothing else in the library depends on this package.
"""
