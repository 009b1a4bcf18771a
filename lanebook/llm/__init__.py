"""Prepare text corpora for language model training: filtering, deduplication, tokenization and sharding.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this package.
"""
