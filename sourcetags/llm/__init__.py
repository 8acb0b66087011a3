"""Operators that prepare text collections for training language models.

Each module holds one operator as plain functions on DataFrames, and at its end a job of
``(spark, tables_dir)`` that applies it to a whole table with production settings.
Nothing outside this subpackage imports it.
"""
