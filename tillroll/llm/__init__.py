"""Preparing text corpora for training language models, as Spark jobs.

Nothing else in the library imports this package.  Each module holds one
operator with a general interface over DataFrames; ``queries`` applies them to
a folder of tables (``documents``, ``labels`` and ``embeddings``).
"""
