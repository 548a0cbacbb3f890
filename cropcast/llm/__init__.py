"""Preparing text for language-model training: privacy, deduplication, quality, tokens.

Each module holds one operator on Spark tables of texts; :mod:`.jobs` applies
them to whole tables. Nothing outside this package depends on it.
"""
