"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over DataFrames; ``queries`` applies them to
a folder of tables.  Nothing else in the library depends on this package.
"""
