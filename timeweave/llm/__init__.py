"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator with a general interface. ``queries`` applies the
operators to a folder of tables and returns compact, checkable results. Nothing outside
this package imports it.
"""
