"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that runs it on the standard
tables (``documents``, ``labels``, ``pages``, ``embeddings``).  Nothing else
in the library depends on this package.
"""
