"""Text preprocessing for language models: crawl ingestion, cleaning, deduplication, search, tokenisation and packing.

Nothing else in the library depends on this package.
"""
