"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` binds them to a folder of tables.
"""
