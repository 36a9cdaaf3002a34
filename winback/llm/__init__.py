"""Preprocessing of text corpora and embeddings for language model training.

Each operator is a module of DataFrame transformations; ``queries`` applies them to the tables in a
data directory. Document tables have ``doc_id`` and ``text`` columns, and vector tables have
``vec_id`` and ``embedding`` columns. Nothing else in winback depends on this package.
"""
