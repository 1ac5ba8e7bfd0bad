"""Sparse vector representations of words, posts and blogs.

A sparse matrix is a table of ``(item, feature, weight)`` with one row per non-zero entry. Features
are words, and the vocabulary grows with the corpus, so models are also stored as DataFrames.
"""
