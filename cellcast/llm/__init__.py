"""LLM training data preparation: extraction, filtering, deduplication, search, tokenization and packing.

Nothing else in the library depends on this package. ``queries`` applies each operator to tables in a data directory.
"""
