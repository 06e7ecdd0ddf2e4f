"""Operators for preparing language-model training data from a crawled corpus.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
