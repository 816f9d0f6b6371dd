"""Corpus operators for language-model training data: sharding, deduplication, filtering, mixing, encoding.

Nothing outside this package imports it. Every operator takes a DataFrame of
documents (or vectors) and returns a DataFrame; `queries.py` applies them to the
tables of a data folder.
"""
