"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function on DataFrames with its own
parameters, and one function of ``(spark, tables_dir)`` that applies it to a
whole table of a data folder.
"""
