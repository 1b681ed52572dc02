"""Preparation of text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame
that works on any table with an id and a text column, and a thin function
``(spark, tables_dir)`` that applies it to the ``documents`` table of a folder.
"""
