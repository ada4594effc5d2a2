"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
`run_*` function that applies it to the tables of a data folder.
"""
