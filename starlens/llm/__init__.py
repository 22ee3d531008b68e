"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator: a general function over DataFrames, and a thin
query that applies it to a whole table and returns one row per input row.
"""
