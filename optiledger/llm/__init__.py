"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames and the job that runs it
on a folder of tables. Nothing else in the library depends on this package.
"""
