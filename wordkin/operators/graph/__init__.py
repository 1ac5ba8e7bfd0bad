"""Algorithms on undirected graphs.

An edge table has bigint columns ``src`` and ``dst``, plus ``weight`` for weighted algorithms, and
contains every edge in both directions.
"""
